-- Every pair of a current line and a token of its item in the preceding export, with its outcome.
-- uses: current_lines, exports
WITH pairs AS (
    SELECT DISTINCT
        c.export_date, c.item_index, c.so_mat_index, c.pl, c.sold_to_party_text, c.requested_date, c.confirmed_date,
        c.confirmed_quantity, c.total_stock, c.open_qty, c.token, p.token AS previous_token,
        abs(c.confirmed_quantity - coalesce(p.confirmed_quantity, 0)) AS gap
    FROM current_lines c
    JOIN exports e ON e.export_date = c.export_date
    LEFT JOIN current_lines p ON p.export_date = e.previous_export AND p.item_index = c.item_index
), marked AS (
    SELECT *, token IS DISTINCT FROM previous_token AND EXISTS (
        SELECT 1 FROM pairs s
        WHERE s.export_date = p.export_date AND s.item_index = p.item_index
            AND s.token = s.previous_token AND s.token IN (p.token, p.previous_token)
    ) AS elsewhere
    FROM pairs p
), remaining AS (
    SELECT export_date, item_index, max(open_qty) = sum(confirmed_quantity) AS balanced, min(gap) AS least_gap
    FROM marked
    WHERE NOT elsewhere
    GROUP BY export_date, item_index
)
SELECT
    marked.* EXCLUDE (gap, elsewhere),
    CASE
        WHEN elsewhere THEN 'settled_elsewhere'
        WHEN NOT balanced AND gap > least_gap THEN 'not_nearest'
        ELSE 'kept'
    END AS outcome
FROM marked JOIN remaining USING (export_date, item_index)
