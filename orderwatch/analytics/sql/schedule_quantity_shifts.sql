-- Every single unit of an item compared with the unit of equal number in the preceding export.
-- uses: order_book, item_rollup, exports
WITH units AS (
    SELECT *, row_number() OVER (PARTITION BY export_date, item_index ORDER BY confirmed_date) AS unit_no
    FROM (
        SELECT export_date, item_index, confirmed_date, unnest(range(confirmed_quantity))
        FROM order_book
        WHERE confirmed_date IS NOT NULL AND confirmed_quantity > 0
    )
), units_before AS (
    SELECT next_export AS export_date, item_index, confirmed_date AS previous_date, unit_no
    FROM units JOIN exports USING (export_date)
), in_both AS (
    SELECT export_date, item_index FROM item_rollup
    INTERSECT
    SELECT next_export, item_index FROM item_rollup JOIN exports USING (export_date)
)
SELECT
    export_date, item_index, previous_date, confirmed_date, count(*) AS units,
    (confirmed_date - previous_date)::INT AS shift_days
FROM (FROM units FULL JOIN units_before USING (export_date, item_index, unit_no))
JOIN in_both USING (export_date, item_index)
WHERE previous_date IS DISTINCT FROM confirmed_date
GROUP BY export_date, item_index, previous_date, confirmed_date
