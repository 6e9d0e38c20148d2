-- Gone and new items of the same export, document and material.
-- uses: export_item_diff, item_rollup, exports
WITH gone AS (
    SELECT i.* REPLACE (d.export_date AS export_date)
    FROM export_item_diff d
    JOIN exports e ON e.export_date = d.export_date
    JOIN item_rollup i ON i.export_date = e.previous_export AND i.item_index = d.item_index
    WHERE change = 'gone'
), entered AS (
    SELECT i.* FROM export_item_diff JOIN item_rollup i USING (export_date, item_index) WHERE change = 'new'
)
SELECT
    export_date, g.item_index AS old_item_index, n.item_index AS new_item_index, so_mat_index,
    g.confirmed_date AS old_confirmed_date, n.confirmed_date AS new_confirmed_date,
    (n.confirmed_date - g.confirmed_date)::INT AS slip_days, g.order_quantity = n.order_quantity AS same_quantity
FROM gone g JOIN entered n USING (export_date, so_mat_index)
