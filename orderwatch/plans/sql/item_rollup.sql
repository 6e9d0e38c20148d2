-- One row per export and item.
-- uses: order_book
SELECT
    export_date,
    item_index,
    max(so_mat_index) AS so_mat_index,
    max(sales_document) AS sales_document,
    max(sales_document_item) AS sales_document_item,
    max(sd_document_category) AS sd_document_category,
    max(sold_to_party) AS sold_to_party,
    max(sold_to_party_text) AS sold_to_party_text,
    max(customer_reference) AS customer_reference,
    max(material) AS material,
    max(material_text) AS material_text,
    max(pl) AS pl,
    max(mrp_controller) AS mrp_controller,
    max(standard_lead_time) AS standard_lead_time,
    max(created_on) AS created_on,
    max(requested_date) AS requested_date,
    max(confirmed_date) AS confirmed_date,
    max(order_quantity) AS order_quantity,
    sum(confirmed_quantity)::BIGINT AS confirmed_quantity,
    max(delivery_quantity) AS delivery_quantity,
    max(total_stock) AS total_stock,
    count(*) AS line_count,
    (max(order_quantity) - sum(confirmed_quantity))::BIGINT AS not_confirmed
FROM order_book
GROUP BY export_date, item_index
