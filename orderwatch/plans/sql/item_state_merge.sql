-- Every item's latest values and the span of exports that hold it.
-- uses: item_rollup, exports
SELECT
    i.item_index, first_export, last_export, exports_seen, next_export AS closed_on, sold_to_party, material,
    requested_date, confirmed_date, order_quantity, delivery_quantity, not_confirmed
FROM (
    SELECT item_index, min(export_date) AS first_export, max(export_date) AS last_export, count(*) AS exports_seen
    FROM item_rollup
    GROUP BY item_index
) span
JOIN item_rollup i ON i.item_index = span.item_index AND i.export_date = last_export
JOIN exports e ON e.export_date = last_export
