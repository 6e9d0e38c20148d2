-- Materials ranked by reported shortfall.
-- uses: reported_items
WITH materials AS (
    SELECT export_date, material, count(*) AS item_count, sum(not_confirmed)::BIGINT AS not_confirmed
    FROM reported_items
    GROUP BY export_date, material
), ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS place,
        sum(not_confirmed) OVER ranking AS so_far,
        sum(not_confirmed) OVER (PARTITION BY export_date) AS total
    FROM materials
    WINDOW ranking AS (PARTITION BY export_date ORDER BY not_confirmed DESC, material)
)
SELECT
    export_date, material, place, item_count, not_confirmed, so_far / total AS cumulative_share,
    CASE
        WHEN 5 * (so_far - not_confirmed) < 4 * total THEN 'A'
        WHEN 20 * (so_far - not_confirmed) < 19 * total THEN 'B'
        ELSE 'C'
    END AS band
FROM ranked
