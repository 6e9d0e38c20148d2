-- What is short, overdue and uncollected per export and customer.
-- uses: order_book, item_rollup, current_lines
WITH customers AS (
    SELECT
        export_date, sold_to_party, max(sold_to_party_text) AS sold_to_party_text,
        coalesce(bool_or(sold_to_party_text IN (SELECT sold_to_party_text FROM watchlist)), false) AS watched
    FROM order_book
    GROUP BY export_date, sold_to_party
), items AS (
    SELECT
        export_date, sold_to_party, count(*) AS items, count(*) FILTER (not_confirmed > 0) AS short,
        sum(not_confirmed) FILTER (not_confirmed > 0) AS units
    FROM item_rollup
    GROUP BY export_date, sold_to_party
), promises AS (
    SELECT export_date, sold_to_party, count(*) AS live, count(*) FILTER (forgotten) AS lying, count(*) FILTER (overdue) AS late
    FROM current_lines
    GROUP BY export_date, sold_to_party
)
SELECT
    customers.*, coalesce(items.items, 0) AS item_count, coalesce(short, 0) AS short_items,
    coalesce(units, 0)::BIGINT AS short_quantity, coalesce(live, 0) AS current_lines,
    coalesce(lying, 0) AS forgotten_lines, coalesce(late, 0) AS overdue_lines, late / live AS overdue_share
FROM customers LEFT JOIN items USING (export_date, sold_to_party) LEFT JOIN promises USING (export_date, sold_to_party)
