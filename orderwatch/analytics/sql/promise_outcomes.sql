-- What became of the items that were promised in full by the next export.
-- uses: item_rollup, exports
SELECT *, (closed_items + waiting_items) / due_items AS kept_share
FROM (
    SELECT
        i.export_date,
        i.mrp_controller,
        count(*) AS due_items,
        count(*) - count(n.item_index) AS closed_items,
        count(*) FILTER (n.confirmed_date <= i.confirmed_date) AS waiting_items,
        count(*) FILTER (n.confirmed_date > i.confirmed_date) AS postponed_items,
        count(n.item_index) - count(n.confirmed_date) AS withdrawn_items
    FROM item_rollup i
    JOIN exports e ON e.export_date = i.export_date
    LEFT JOIN item_rollup n ON n.export_date = e.next_export AND n.item_index = i.item_index
    WHERE i.not_confirmed <= 0 AND i.confirmed_date > i.export_date AND i.confirmed_date <= e.next_export
    GROUP BY i.export_date, i.mrp_controller
)
