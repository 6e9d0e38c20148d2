-- The volume of each weekly delivery per product line.
-- uses: current_lines
SELECT
    export_date,
    delivery_day,
    pl,
    ((delivery_day - export_date) // 7)::INT AS weeks_ahead,
    count(*) AS line_count,
    count(DISTINCT sold_to_party) AS customer_count,
    sum(confirmed_quantity)::BIGINT AS quantity,
    count(*) FILTER (confirmed_date < export_date) AS carried_over_lines,
    count(*) FILTER (overdue) AS overdue_lines
FROM (
    SELECT *, greatest(confirmed_date, export_date) AS ready, ready + ((11 - isodow(ready)) % 7)::INT AS delivery_day
    FROM current_lines
)
GROUP BY export_date, delivery_day, pl
