-- The size of the unconfirmed report under other limits.
-- uses: item_rollup, exports
WITH grid AS (
    SELECT *, unnest([0, 7, 14, 28]) AS min_age_days
    FROM (SELECT export_date, unnest([14, 28, 42, 56, 84]) AS horizon_days FROM exports)
)
SELECT
    g.export_date, horizon_days, min_age_days, count(item_index) AS item_count,
    count(DISTINCT sold_to_party) AS customer_count, coalesce(sum(not_confirmed), 0)::BIGINT AS not_confirmed
FROM grid g
LEFT JOIN item_rollup i ON i.export_date = g.export_date AND not_confirmed > 0
    AND requested_date <= g.export_date + horizon_days AND created_on <= g.export_date - min_age_days
GROUP BY g.export_date, horizon_days, min_age_days
