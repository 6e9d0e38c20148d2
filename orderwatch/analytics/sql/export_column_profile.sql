-- Blanks, placeholders and distinct values of every export column.
-- uses: checked_lines
WITH finite AS (
    SELECT * REPLACE (if(isfinite(order_value), if(order_value = 0, 0, order_value), NULL) AS order_value)
    FROM checked_lines
), texts AS (
    SELECT
        export_date,
        len(blank_columns) AS blanks,
        COLUMNS(* EXCLUDE (export_date, received_at, blank_columns, bad_date_columns))::VARCHAR
    FROM finite
)
SELECT
    export_date,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (cell IS NULL AND blanks = 1) AS only_null_count,
    count(*) FILTER (cell IN ('#', '')) AS placeholder_count,
    count(DISTINCT cell) AS distinct_count,
    if(column_name = 'order_value' OR column_name LIKE '%quantity', NULL, max(length(cell)))::INT AS longest
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_date, blanks))))
GROUP BY export_date, column_name
