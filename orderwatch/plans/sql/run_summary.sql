-- Each export's clocks and counts.
-- uses: order_book, confirmed_lines, partly_delivered_lines, current_lines, item_rollup, reported_items
SELECT
    export_date,
    (SELECT max(delivery_cutoff) FROM confirmed_lines t WHERE t.export_date = e.export_date) AS delivery_cutoff,
    (SELECT max(snapshot_date) FROM current_lines t WHERE t.export_date = e.export_date) AS snapshot_date,
    (SELECT strftime(max(snapshot_date), 'Confirmation_%Y.%m.%d') FROM current_lines t
        WHERE t.export_date = e.export_date) AS snapshot_label,
    raw_lines,
    (SELECT count(*) FROM order_book t WHERE t.export_date = e.export_date) AS book_lines,
    (SELECT count(*) FROM confirmed_lines t WHERE t.export_date = e.export_date) AS confirmed_lines,
    (SELECT count(*) FROM partly_delivered_lines t WHERE t.export_date = e.export_date) AS partly_delivered_lines,
    (SELECT count(*) FROM current_lines t WHERE t.export_date = e.export_date) AS current_lines,
    (SELECT count(*) FROM current_lines t WHERE t.export_date = e.export_date AND forgotten) AS forgotten_lines,
    (SELECT count(*) FROM item_rollup t WHERE t.export_date = e.export_date) AS item_count,
    (SELECT count(*) FROM item_rollup t WHERE t.export_date = e.export_date AND not_confirmed > 0) AS short_items,
    (SELECT count(*) FROM reported_items t WHERE t.export_date = e.export_date) AS reported_items
FROM (SELECT export_date, count(*) AS raw_lines FROM order_lines GROUP BY export_date) e
