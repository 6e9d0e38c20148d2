-- The change report of the earliest export.
-- uses: change_rows, exports
SELECT * FROM change_rows WHERE export_date = (SELECT min(export_date) FROM exports)
