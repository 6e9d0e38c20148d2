-- Complete order lines of any category, with real dates.
-- uses: checked_lines
SELECT * EXCLUDE (blank_columns, bad_date_columns) REPLACE (
    try_strptime(created_on, '%Y.%m.%d')::DATE AS created_on,
    try_strptime(requested_date, '%Y.%m.%d')::DATE AS requested_date,
    try_strptime(confirmed_date, '%Y.%m.%d')::DATE AS confirmed_date
)
FROM checked_lines
WHERE len(blank_columns) = 0 AND len(bad_date_columns) = 0
