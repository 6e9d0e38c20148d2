-- The latest export's items spread over the statuses, step by step, at the observed rates.
-- uses: item_statuses
WITH RECURSIVE states AS (
    SELECT pl, unnest(['absent', 'short', 'forgotten', 'delivering', 'confirmed']) AS status
    FROM (SELECT DISTINCT pl FROM item_statuses WHERE next_export IS NULL)
), observed AS (
    SELECT
        s.pl, s.status, coalesce(n.status, 'absent') AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY s.pl, s.status) AS rate
    FROM item_statuses s LEFT JOIN item_statuses n ON n.export_date = s.next_export AND n.item_index = s.item_index
    WHERE s.next_export IS NOT NULL
    GROUP BY s.pl, s.status, target
), rates AS (
    FROM observed
    UNION ALL
    SELECT pl, status, status, 1 FROM states ANTI JOIN observed USING (pl, status)
), projected AS (
    SELECT pl, 0 AS step, status, count(*)::DOUBLE AS items FROM item_statuses WHERE next_export IS NULL GROUP BY pl, status
    UNION ALL
    SELECT pl, step + 1, target, sum(items * rate)
    FROM projected JOIN rates USING (pl, status)
    WHERE step < 6
    GROUP BY pl, step, target
)
SELECT pl, step, status, coalesce(items, 0) AS expected_items
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS step FROM states) LEFT JOIN projected USING (pl, step, status)
