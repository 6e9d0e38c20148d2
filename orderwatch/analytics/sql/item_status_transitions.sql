-- Moves between statuses from one export to the next.
-- uses: item_statuses
SELECT *, item_count / sum(item_count) OVER (PARTITION BY export_date, from_status) AS share
FROM (
    SELECT
        export_date, coalesce(p.status, 'absent') AS from_status, coalesce(n.status, 'absent') AS to_status,
        count(*) AS item_count
    FROM (SELECT export_date, item_index, status FROM item_statuses WHERE previous_export IS NOT NULL) n
    FULL JOIN (SELECT next_export AS export_date, item_index, status FROM item_statuses WHERE next_export IS NOT NULL) p
        USING (export_date, item_index)
    GROUP BY ALL
)
