-- Overdue promises under each delivery weekday.
-- uses: current_lines, exports
SELECT
    export_date,
    weekday,
    count(token) AS current_lines,
    count(*) FILTER (confirmed_date > wanted_on) AS overdue_lines,
    count(*) FILTER (confirmed_date = next_one) AS next_delivery_lines,
    count(*) FILTER (
        confirmed_date > wanted_on AND confirmed_date <> next_one AND total_stock > 0 AND wanted_on <= next_one
    ) AS available_lines
FROM (
    SELECT
        *,
        requested_date + ((7 + weekday - isodow(requested_date)) % 7)::INT AS wanted_on,
        export_date + ((7 + weekday - isodow(export_date)) % 7)::INT AS next_one
    FROM (SELECT export_date, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday FROM exports)
    LEFT JOIN current_lines USING (export_date)
)
GROUP BY export_date, weekday
