-- Items that are wanted soon, are old enough and are not fully confirmed.
-- uses: reported_items
SELECT
    export_date, pl, sold_to_party, sold_to_party_text, sales_document, customer_reference, sales_document_item,
    material, material_text, mrp_controller, created_on, requested_date, confirmed_date, order_quantity, not_confirmed
FROM reported_items
