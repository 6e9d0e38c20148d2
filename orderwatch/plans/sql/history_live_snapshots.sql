-- The promise columns of each history sheet that hold any text.
-- uses: history_cells
SELECT
    sheet_date,
    column_date,
    strftime(column_date, 'Confirmation_%Y.%m.%d') AS label,
    row_number() OVER (PARTITION BY sheet_date ORDER BY column_date DESC)::INT AS place,
    count(*) AS filled_cells,
    count(DISTINCT item_index) AS item_count
FROM history_cells
WHERE cell IS NOT NULL
GROUP BY sheet_date, column_date
