-- Order-book rows that have a promise, with their export's delivery cutoff.
-- uses: order_book
SELECT
    *,
    order_quantity - delivery_quantity AS open_qty,
    max(created_on) OVER (PARTITION BY export_date) AS delivery_cutoff
FROM order_book
WHERE confirmed_date IS NOT NULL
