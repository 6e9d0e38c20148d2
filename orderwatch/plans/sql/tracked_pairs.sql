-- The pairs that every run stores when exports are run in order. A snapshot's id is its date and its export.
-- uses: current_lines, history_import
WITH RECURSIVE snapshots AS (
    SELECT DISTINCT snapshot_date, export_date FROM current_lines
    UNION
    SELECT snapshot_date, NULL FROM history_import
), lineage AS (
    SELECT export_date, concat(snapshot_date, export_date) AS id, (
        SELECT max(concat(p.snapshot_date, p.export_date))
        FROM snapshots p
        WHERE p.snapshot_date < s.snapshot_date AND (p.export_date IS NULL OR p.export_date < s.export_date)
    ) AS previous_id
    FROM snapshots s
), promises AS (
    SELECT id, previous_id, item_index, token, confirmed_quantity, struct_pack(
        export_date, snapshot_date, so_mat_index, pl, sold_to_party_text, requested_date, confirmed_date, total_stock,
        open_qty
    ) AS line
    FROM current_lines JOIN lineage USING (export_date)
), first_snapshots AS (
    SELECT
        id, item_index, token, confirmed_quantity, line, NULL::VARCHAR AS previous_token,
        strftime(line.snapshot_date, '%Y.%m.%d=') || token AS trail
    FROM promises
    WHERE previous_id IS NULL
    UNION ALL
    SELECT
        snapshot_date::VARCHAR, item_index, strftime(confirmed_date, '%Y.%m.%d_') || confirmed_quantity || '/' || open_qty,
        confirmed_quantity, NULL, NULL, trail
    FROM history_import
), history AS (
    FROM first_snapshots
    UNION ALL
    SELECT
        id, item_index, token, confirmed_quantity, line, previous_token,
        concat_ws(';', strftime(line.snapshot_date, '%Y.%m.%d=') || token, nullif(previous_trail, ''))
    FROM (
        FROM (
            SELECT DISTINCT
                c.*, p.token AS previous_token, p.trail AS previous_trail, c.token IS NOT DISTINCT FROM p.token AS same,
                abs(c.confirmed_quantity::HUGEINT - coalesce(p.confirmed_quantity, 0)) AS gap
            FROM promises c LEFT JOIN history p ON p.id = c.previous_id AND p.item_index = c.item_index
            WHERE c.previous_id IN (SELECT id FROM history)
        )
        QUALIFY same OR NOT (
            bool_or(same) OVER (PARTITION BY id, item_index, token)
            OR bool_or(same) OVER (PARTITION BY id, item_index, previous_token)
        )
    )
    WINDOW item AS (PARTITION BY id, item_index)
    QUALIFY max(line.open_qty) OVER item = sum(confirmed_quantity) OVER item OR gap = min(gap) OVER item
)
SELECT item_index, token, confirmed_quantity, unnest(line), previous_token, trail FROM history WHERE line IS NOT NULL
