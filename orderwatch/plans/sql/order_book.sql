-- Clean lines with the stock rows of their export and material.
-- uses: clean_lines, clean_stock
SELECT
    export_date, item_index, so_mat_index, sales_document, sales_document_item, sd_document_category,
    sold_to_party, sold_to_party_text, customer_reference, material, material_text, pl, mrp_controller,
    standard_lead_time, created_on, requested_date, confirmed_date, order_quantity, confirmed_quantity,
    delivery_quantity, total_stock
FROM clean_lines LEFT JOIN clean_stock USING (export_date, material)
