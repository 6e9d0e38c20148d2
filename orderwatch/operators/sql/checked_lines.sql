-- Raw order lines with the columns that are blank and those that hold no real date.
SELECT
    *,
    list_sort(list_distinct([
        if(sales_document IS NULL, 'sales_document', NULL),
        if(sales_document_item IS NULL, 'sales_document_item', NULL),
        if(sd_document_category IS NULL, 'sd_document_category', NULL),
        if(sold_to_party IS NULL, 'sold_to_party', NULL),
        if(sold_to_party_text IS NULL, 'sold_to_party_text', NULL),
        if(customer_reference IS NULL, 'customer_reference', NULL),
        if(material IS NULL, 'material', NULL),
        if(material_text IS NULL, 'material_text', NULL),
        if(pl IS NULL, 'pl', NULL),
        if(mrp_controller IS NULL, 'mrp_controller', NULL),
        if(standard_lead_time IS NULL, 'standard_lead_time', NULL),
        if(product_hierarchy IS NULL, 'product_hierarchy', NULL),
        if(product_hierarchy_text IS NULL, 'product_hierarchy_text', NULL),
        if(plant IS NULL, 'plant', NULL),
        if(isfinite(order_value), NULL, 'order_value'),
        if(created_on IS NULL, 'created_on', NULL),
        if(requested_date IS NULL, 'requested_date', NULL),
        if(confirmed_date IS NULL, 'confirmed_date', NULL),
        if(order_quantity IS NULL, 'order_quantity', NULL),
        if(confirmed_quantity IS NULL, 'confirmed_quantity', NULL),
        if(delivery_quantity IS NULL, 'delivery_quantity', NULL)
    ])) AS blank_columns,
    list_sort(list_distinct([
        if(strftime(try_strptime(created_on, '%Y.%m.%d'), '%Y.%m.%d') = created_on, NULL, 'created_on'),
        if(strftime(try_strptime(requested_date, '%Y.%m.%d'), '%Y.%m.%d') = requested_date, NULL, 'requested_date'),
        if(confirmed_date IN ('#', strftime(try_strptime(confirmed_date, '%Y.%m.%d'), '%Y.%m.%d')), NULL, 'confirmed_date')
    ])) AS bad_date_columns
FROM order_lines
