-- Items that are shorter when every line counts once.
-- uses: clean_lines, clean_stock, item_rollup
WITH once AS (
    SELECT * EXCLUDE (received_at), count(*) AS arrivals FROM clean_lines GROUP BY ALL
), repeated AS (
    SELECT export_date, material, true AS is_repeated FROM clean_stock GROUP BY export_date, material HAVING count(*) > 1
), single AS (
    SELECT
        export_date,
        item_index,
        (max(order_quantity) - sum(confirmed_quantity))::BIGINT AS single_not_confirmed,
        sum(arrivals - 1)::BIGINT AS repeated_lines,
        count(is_repeated) > 0 AS repeated_stock
    FROM once LEFT JOIN repeated USING (export_date, material)
    GROUP BY export_date, item_index
)
SELECT
    export_date, item_index, not_confirmed AS shown_not_confirmed, single_not_confirmed, repeated_lines,
    repeated_stock, not_confirmed <= 0 AS hidden
FROM single JOIN item_rollup USING (export_date, item_index)
WHERE single_not_confirmed > 0 AND single_not_confirmed > not_confirmed
