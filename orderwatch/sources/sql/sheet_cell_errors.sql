-- Cells that keep an archived order row from being typed.
-- uses: header_names, sheet_schema_drift
WITH slots AS (
    SELECT archive_id, row_no, column_no, column_name, cells[column_no + 1] AS cell
    FROM sheet_rows
    JOIN header_names USING (archive_id, sheet_name)
    JOIN sheet_schema_drift USING (archive_id, sheet_name)
    WHERE sheet_name = 'Open_orders_A101' AND loadable AND row_no > header_row AND list_count(cells) > 0
)
SELECT
    archive_id, row_no, column_no, column_name,
    CASE
        WHEN cell IS NULL THEN 'blank'
        WHEN column_name = 'confirmed_date' AND cell = '#' THEN NULL
        WHEN column_name IN ('created_on', 'requested_date', 'confirmed_date')
            AND strftime(try_strptime(cell, '%Y.%m.%d'), '%Y.%m.%d') IS DISTINCT FROM cell THEN 'bad_date'
        WHEN column_name IN ('order_value', 'order_quantity', 'confirmed_quantity', 'delivery_quantity')
            AND NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
        WHEN column_name IN ('order_quantity', 'confirmed_quantity', 'delivery_quantity')
            AND (regexp_matches(cell, '\.0*[1-9]') OR try_cast(split_part(cell, '.', 1) AS BIGINT) IS NULL)
            THEN 'not_whole'
    END AS problem,
    cell
FROM slots
WHERE problem IS NOT NULL
