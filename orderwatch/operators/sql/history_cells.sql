-- One row per history sheet row and promise column.
SELECT
    row_id, sheet_date, item_index, so_mat_index, cell,
    strptime(column_name, 'confirmation_%Y_%m_%d')::DATE AS column_date
FROM (SELECT row_number() OVER () AS row_id, * FROM history_sheets)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^confirmation_\d{4}_\d\d_\d\d$')))
