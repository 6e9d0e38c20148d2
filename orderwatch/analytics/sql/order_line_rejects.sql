-- Raw lines that never reach the order book.
-- uses: checked_lines
SELECT
    export_date, sales_document, sales_document_item, material, confirmed_date,
    CASE
        WHEN len(blank_columns) > 0 THEN 'blank_cell'
        WHEN len(bad_date_columns) > 0 THEN 'bad_date'
        ELSE 'not_an_order'
    END AS reason,
    CASE reason
        WHEN 'blank_cell' THEN array_to_string(blank_columns, ',')
        WHEN 'bad_date' THEN array_to_string(bad_date_columns, ',')
        ELSE 'sd_document_category'
    END AS bad_columns
FROM checked_lines
WHERE len(blank_columns) > 0 OR len(bad_date_columns) > 0 OR sd_document_category <> 'Order'
