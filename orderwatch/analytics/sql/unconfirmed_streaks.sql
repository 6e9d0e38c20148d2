-- Unbroken stays on the unconfirmed report.
-- uses: reported_items, item_rollup, exports
WITH streaks AS (
    SELECT
        item_index,
        min(export_date) AS first_export,
        max(export_date) AS last_export,
        count(*) AS export_count,
        first(not_confirmed ORDER BY export_date) AS first_not_confirmed,
        last(not_confirmed ORDER BY export_date) AS last_not_confirmed
    FROM (
        SELECT *, export_no - row_number() OVER (PARTITION BY item_index ORDER BY export_no) AS run
        FROM reported_items JOIN exports USING (export_date)
    )
    GROUP BY item_index, run
)
SELECT
    s.*,
    CASE
        WHEN next_export IS NULL THEN 'open'
        WHEN n.item_index IS NULL THEN 'gone'
        WHEN n.not_confirmed <= 0 THEN 'confirmed'
        ELSE 'deferred'
    END AS ended_by
FROM streaks s
JOIN exports e ON e.export_date = last_export
LEFT JOIN item_rollup n ON n.export_date = next_export AND n.item_index = s.item_index
