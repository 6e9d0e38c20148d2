-- Confirmed lines that aren't partly delivered, with all their columns.
-- uses: confirmed_lines
SELECT
    *,
    delivery_quantity = 0 AND confirmed_date < snapshot_date AS forgotten,
    confirmed_date > requested_date + ((11 - isodow(requested_date)) % 7)::INT AS overdue,
    strftime(confirmed_date, '%Y.%m.%d') || '_' || confirmed_quantity || '/' || open_qty AS token
FROM (
    SELECT *, max(created_on) OVER (PARTITION BY export_date) AS snapshot_date
    FROM confirmed_lines
    WHERE NOT (delivery_quantity > 0 AND confirmed_date <= delivery_cutoff)
)
