-- Each controller's slips against their rate in all earlier exports.
-- uses: item_rollup, exports
WITH counts AS (
    SELECT
        i.export_date, i.mrp_controller, count(*) AS exposed_items,
        count(*) FILTER (i.confirmed_date > p.confirmed_date) AS slipped_items
    FROM item_rollup i
    JOIN exports e ON e.export_date = i.export_date
    JOIN item_rollup p ON p.export_date = e.previous_export AND p.item_index = i.item_index
    WHERE i.confirmed_date IS NOT NULL AND p.confirmed_date > p.export_date
    GROUP BY i.export_date, i.mrp_controller
), rates AS (
    SELECT *, (
        SELECT (sum(slipped_items) + 1) / (sum(exposed_items) + 2)
        FROM counts p
        WHERE p.mrp_controller = c.mrp_controller AND p.export_date < c.export_date
    ) AS usual_rate
    FROM counts c
)
SELECT
    *,
    (slipped_items - exposed_items * usual_rate) / sqrt(exposed_items * usual_rate * (1 - usual_rate)) AS z_score,
    coalesce(z_score >= 4 AND slipped_items >= 5, false) AS alert
FROM rates
