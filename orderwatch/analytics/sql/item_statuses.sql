-- The status of every item in every export that holds it.
-- uses: item_rollup, current_lines, exports
SELECT
    export_date, previous_export, next_export, item_index, pl,
    CASE
        WHEN not_confirmed > 0 THEN 'short'
        WHEN EXISTS (
            SELECT 1 FROM current_lines c WHERE c.export_date = i.export_date AND c.item_index = i.item_index AND forgotten
        ) THEN 'forgotten'
        WHEN delivery_quantity > 0 THEN 'delivering'
        ELSE 'confirmed'
    END AS status
FROM item_rollup i JOIN exports USING (export_date)
