-- The named positions in the header rows of archived order and stock sheets.
WITH words AS (
    SELECT
        archive_id,
        sheet_name,
        row_no AS header_row,
        (generate_subscripts(cells, 1) - 1)::INT AS column_no,
        trim(regexp_replace(unnest(cells), '[\p{Z}\t-\r\x{85}]+', ' ', 'g'), ' ') AS header
    FROM sheet_rows
    WHERE (sheet_name = 'Open_orders_A101' AND row_no = 2) OR (sheet_name = 'MBEW_A101' AND row_no = 1)
)
SELECT
    archive_id, sheet_name, header_row, column_no,
    translate(header, ' -ABCDEFGHIJKLMNOPQRSTUVWXYZ', '__abcdefghijklmnopqrstuvwxyz') AS column_name
FROM words
WHERE header <> ''
