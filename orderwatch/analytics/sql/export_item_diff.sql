-- Items that are new, returned, changed or gone.
-- uses: item_rollup, exports
WITH present AS (
    SELECT i.* FROM item_rollup i JOIN exports USING (export_date) WHERE previous_export IS NOT NULL
), past AS (
    SELECT i.* REPLACE (next_export AS export_date)
    FROM item_rollup i JOIN exports USING (export_date)
    WHERE next_export IS NOT NULL
), first_seen AS (
    SELECT item_index, min(export_date) AS first_export FROM item_rollup GROUP BY item_index
)
SELECT
    export_date,
    item_index,
    CASE
        WHEN n.line_count IS NULL THEN 'gone'
        WHEN p.line_count IS NOT NULL THEN 'changed'
        WHEN first_export = export_date THEN 'new'
        ELSE 'returned'
    END AS change,
    if(change <> 'changed', '', concat_ws(
        ',',
        if(n.requested_date <> p.requested_date, 'requested_date', NULL),
        if(n.confirmed_date IS DISTINCT FROM p.confirmed_date, 'confirmed_date', NULL),
        if(n.order_quantity <> p.order_quantity, 'order_quantity', NULL),
        if(n.confirmed_quantity <> p.confirmed_quantity, 'confirmed_quantity', NULL),
        if(n.delivery_quantity <> p.delivery_quantity, 'delivery_quantity', NULL)
    )) AS changed_columns,
    n.not_confirmed,
    p.not_confirmed AS previous_not_confirmed
FROM present n FULL JOIN past p USING (export_date, item_index) JOIN first_seen USING (item_index)
WHERE change <> 'changed' OR changed_columns <> ''
