-- Raw rows by export and hour of arrival.
-- uses: checked_lines
SELECT
    export_date,
    received_at::DATE AS received_date,
    hour(received_at)::INT AS received_hour,
    count(*) AS row_count,
    count(*) FILTER (len(blank_columns) > 0) AS incomplete_rows,
    count(*) FILTER (confirmed_date = '#') AS undated_rows,
    received_at::DATE > export_date AS late
FROM checked_lines
GROUP BY ALL
