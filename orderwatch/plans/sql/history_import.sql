-- The wide history with one trail per row.
-- uses: history_cells
WITH fields AS (
    SELECT
        *,
        try_strptime(split_part(cell, '_', 1), '%Y.%m.%d')::DATE AS promised,
        try_cast(regexp_extract(cell, '_(-?\d+)/', 1) AS BIGINT) AS confirmed,
        try_cast(regexp_extract(cell, '/(-?\d+)$', 1) AS BIGINT) AS still_open
    FROM history_cells
    WHERE item_index IS NOT NULL
), checked AS (
    SELECT *, coalesce(cell = strftime(promised, '%Y.%m.%d') || '_' || confirmed || '/' || still_open, false) AS counts
    FROM fields
)
SELECT
    sheet_date AS snapshot_date,
    item_index,
    so_mat_index,
    max(promised) FILTER (counts AND column_date = sheet_date) AS confirmed_date,
    max(confirmed) FILTER (counts AND column_date = sheet_date) AS confirmed_quantity,
    max(still_open) FILTER (counts AND column_date = sheet_date) AS open_qty,
    coalesce(
        string_agg(strftime(column_date, '%Y.%m.%d') || '=' || cell, ';' ORDER BY column_date DESC) FILTER (counts), ''
    ) AS trail,
    (count(cell) FILTER (NOT counts))::INT AS bad_cells
FROM checked
GROUP BY row_id, sheet_date, item_index, so_mat_index
