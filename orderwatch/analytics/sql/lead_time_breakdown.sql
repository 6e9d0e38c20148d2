-- Overdue items by the cause of their delay.
-- uses: item_rollup
SELECT
    export_date,
    pl,
    CASE
        WHEN usual IS NULL THEN 'unknown_lead_time'
        WHEN confirmed_date > usual + ((11 - isodow(usual)) % 7)::INT THEN 'slow_supply'
        ELSE 'short_notice'
    END AS cause,
    count(*) AS item_count,
    median(delay)::DOUBLE AS median_delay_days
FROM (
    SELECT
        *,
        confirmed_date - (requested_date + ((11 - isodow(requested_date)) % 7)::INT) AS delay,
        created_on + try_cast(regexp_extract(standard_lead_time, '^[0-9]{1,4}$') AS INT) AS usual
    FROM item_rollup
)
WHERE delay > 0
GROUP BY ALL
