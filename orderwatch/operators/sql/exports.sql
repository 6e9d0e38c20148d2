-- The exports that have clean lines, with their neighbours.
-- uses: clean_lines
SELECT
    export_date,
    row_number() OVER (ORDER BY export_date) AS export_no,
    lag(export_date) OVER (ORDER BY export_date) AS previous_export,
    lead(export_date) OVER (ORDER BY export_date) AS next_export
FROM (SELECT DISTINCT export_date FROM clean_lines)
