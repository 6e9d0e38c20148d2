-- The unconfirmed report totalled at three levels.
-- uses: reported_items, exports
WITH totals AS (
    SELECT
        export_date,
        ['controller', 'pl', NULL, 'export'][grouping(pl, mrp_controller) + 1] AS level,
        pl,
        mrp_controller,
        count(*) AS item_count,
        count(DISTINCT sold_to_party) AS customer_count,
        count(*) FILTER (requested_date < export_date) AS past_due_items,
        sum(not_confirmed)::BIGINT AS not_confirmed
    FROM reported_items
    GROUP BY export_date, ROLLUP (pl, mrp_controller)
)
SELECT t.*, if(previous_export IS NULL, NULL, t.not_confirmed - coalesce(p.not_confirmed, 0)) AS not_confirmed_change
FROM totals t
JOIN exports e ON e.export_date = t.export_date
LEFT JOIN totals p ON p.export_date = previous_export
    AND p.pl IS NOT DISTINCT FROM t.pl AND p.mrp_controller IS NOT DISTINCT FROM t.mrp_controller
