-- Missing, repeated and unknown columns of each expected sheet.
-- uses: header_names
WITH expected AS (
    SELECT archive_id, unnest(['Open_orders_A101', 'MBEW_A101']) AS sheet_name
    FROM (SELECT DISTINCT archive_id FROM sheet_rows)
), required AS (
    SELECT archive_id, sheet_name, true AS is_required, unnest(if(
        sheet_name = 'MBEW_A101',
        ['material', 'total_stock'],
        [
            'sales_document', 'sales_document_item', 'sd_document_category', 'sold_to_party', 'sold_to_party_text',
            'customer_reference', 'material', 'material_text', 'pl', 'mrp_controller', 'standard_lead_time',
            'product_hierarchy', 'product_hierarchy_text', 'plant', 'order_value', 'created_on', 'requested_date',
            'confirmed_date', 'order_quantity', 'confirmed_quantity', 'delivery_quantity'
        ]
    )) AS column_name
    FROM expected
), found AS (
    SELECT archive_id, sheet_name, column_name, count(*) AS times FROM header_names GROUP BY ALL
), checks AS (
    SELECT
        archive_id,
        sheet_name,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (times IS NULL), '') AS missing_names,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (times > 1), '') AS repeated_names,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_required IS NULL), '') AS extra_names,
        bool_and(coalesce(times, 0) = 1) FILTER (is_required) AS loadable
    FROM required FULL JOIN found USING (archive_id, sheet_name, column_name)
    GROUP BY archive_id, sheet_name
)
SELECT
    archive_id,
    sheet_name,
    EXISTS (SELECT 1 FROM sheet_rows r WHERE r.archive_id = c.archive_id AND r.sheet_name = c.sheet_name) AS present,
    missing_names, repeated_names, extra_names, loadable
FROM checks c
