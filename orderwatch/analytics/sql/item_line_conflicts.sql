-- Item-level columns on which an item's lines disagree.
-- uses: order_book
WITH found AS (
    SELECT
        export_date,
        item_index,
        list_sort(list(DISTINCT material)) AS material,
        list_sort(list(DISTINCT sold_to_party)) AS sold_to_party,
        list_sort(list(DISTINCT strftime(created_on, '%Y.%m.%d'))) AS created_on,
        list_sort(list(DISTINCT strftime(requested_date, '%Y.%m.%d'))) AS requested_date,
        list_sort(list(DISTINCT order_quantity))::VARCHAR[] AS order_quantity,
        list_sort(list(DISTINCT delivery_quantity))::VARCHAR[] AS delivery_quantity
    FROM order_book
    GROUP BY export_date, item_index
)
SELECT export_date, item_index, column_name, len(seen) AS value_count, seen[1] AS least_value, seen[-1] AS greatest_value
FROM found UNPIVOT (seen FOR column_name IN (COLUMNS(* EXCLUDE (export_date, item_index))))
WHERE len(seen) > 1
