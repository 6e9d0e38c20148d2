-- Undelivered overdue lines with each positive stock level received within two weeks of them.
-- uses: clean_lines, clean_stock
SELECT DISTINCT export_date, item_index, material, requested_date, confirmed_date, confirmed_quantity, total_stock
FROM (
    SELECT
        *,
        requested_date + ((11 - isodow(requested_date)) % 7)::INT AS wanted_on,
        export_date + ((11 - isodow(export_date)) % 7)::INT AS next_thursday
    FROM clean_lines
) l
JOIN clean_stock s USING (export_date, material)
WHERE delivery_quantity = 0 AND confirmed_date > wanted_on AND confirmed_date <> next_thursday
    AND wanted_on <= next_thursday AND total_stock > 0
    AND l.received_at BETWEEN s.received_at - INTERVAL 336 HOURS AND s.received_at + INTERVAL 336 HOURS
