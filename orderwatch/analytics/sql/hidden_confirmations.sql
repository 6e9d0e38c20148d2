-- Current tokens that are in no kept pair.
-- uses: current_lines, promise_matching
WITH hidden AS (
    SELECT
        export_date, item_index, token,
        if(bool_and(outcome = 'settled_elsewhere'), 'settled_elsewhere', 'not_nearest') AS reason
    FROM promise_matching
    GROUP BY export_date, item_index, token
    HAVING NOT bool_or(outcome = 'kept')
)
SELECT
    export_date, item_index, token, confirmed_date, confirmed_quantity, count(*) AS line_count,
    bool_or(overdue) AS overdue, reason
FROM current_lines JOIN hidden USING (export_date, item_index, token)
GROUP BY export_date, item_index, token, confirmed_date, confirmed_quantity, reason
