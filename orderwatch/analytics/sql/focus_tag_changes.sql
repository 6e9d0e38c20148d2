-- Tags that an item carries in only one of an export and the preceding one.
-- uses: focus_tags, exports
WITH carried AS (
    SELECT DISTINCT export_date, item_index, unnest(string_split(focus, ', ')) AS tag FROM focus_tags WHERE focus <> ''
), carried_before AS (
    SELECT next_export AS export_date, item_index, tag
    FROM carried JOIN exports USING (export_date)
    WHERE next_export IS NOT NULL
)
SELECT *, 'raised' AS change FROM (FROM carried EXCEPT FROM carried_before)
UNION ALL
SELECT *, if(
    EXISTS (SELECT 1 FROM focus_tags f WHERE f.export_date = lost.export_date AND f.item_index = lost.item_index),
    'cleared',
    'left'
)
FROM (FROM carried_before EXCEPT FROM carried) lost
