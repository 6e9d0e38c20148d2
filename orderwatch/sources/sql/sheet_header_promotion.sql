-- The filled cells below each named header.
-- uses: header_names
SELECT archive_id, sheet_name, row_no, column_no, column_name, cells[column_no + 1] AS cell
FROM sheet_rows JOIN header_names USING (archive_id, sheet_name)
WHERE row_no > header_row AND cells[column_no + 1] IS NOT NULL
