-- Every promise that is later than the item's promise before.
-- uses: clean_lines
WITH promises AS (
    SELECT
        export_date,
        item_index,
        lag(export_date) OVER item AS previous_export,
        lag(max(confirmed_date)) OVER item AS previous_date,
        max(confirmed_date) AS confirmed_date
    FROM clean_lines
    WHERE confirmed_date IS NOT NULL
    GROUP BY export_date, item_index
    WINDOW item AS (PARTITION BY item_index ORDER BY export_date)
)
SELECT
    *,
    (confirmed_date - previous_date)::INT AS slip_days,
    row_number() OVER (PARTITION BY item_index ORDER BY export_date)::INT AS slip_number
FROM promises
WHERE confirmed_date > previous_date
