-- The log of reviewing all exports in order.
-- uses: run_summary, history_import, change_rows
SELECT
    export_date,
    snapshot_date,
    greatest(
        (SELECT max(p.snapshot_date) FROM history_import p WHERE p.snapshot_date < r.snapshot_date),
        (SELECT max(p.snapshot_date) FROM run_summary p
            WHERE p.snapshot_date < r.snapshot_date AND p.export_date < r.export_date)
    ) AS previous_snapshot_date,
    partly_delivered_lines, forgotten_lines, short_items, reported_items,
    (SELECT count(*) FROM change_rows c WHERE c.export_date = r.export_date) AS change_rows,
    (SELECT count(*) FROM change_rows c WHERE c.export_date = r.export_date AND changed) AS changed_rows,
    (SELECT count(*) FROM change_rows c WHERE c.export_date = r.export_date AND focus <> '') AS focus_rows
FROM run_summary r
WHERE book_lines > 0
