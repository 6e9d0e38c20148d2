-- The lines that reach the order book, before stock multiplies them.
-- uses: typed_lines
SELECT
    *,
    sales_document || '_' || sales_document_item AS item_index,
    sales_document || '_' || material AS so_mat_index
FROM typed_lines
WHERE sd_document_category = 'Order'
