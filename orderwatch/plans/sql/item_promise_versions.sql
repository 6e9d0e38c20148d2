-- Runs of consecutive exports in which an item has the same schedule.
-- uses: current_lines, exports
WITH schedules AS (
    SELECT export_date, item_index, string_agg(DISTINCT token, ';' ORDER BY token) AS schedule
    FROM current_lines
    GROUP BY export_date, item_index
), runs AS (
    SELECT *, export_no - row_number() OVER (PARTITION BY item_index, schedule ORDER BY export_no) AS run
    FROM schedules JOIN exports USING (export_date)
)
SELECT
    item_index,
    row_number() OVER (PARTITION BY item_index ORDER BY min(export_date))::INT AS version,
    schedule,
    min(export_date) AS valid_from,
    if(count(next_export) = count(*), max(next_export), NULL) AS valid_to,
    count(*) AS export_count
FROM runs
GROUP BY item_index, schedule, run
