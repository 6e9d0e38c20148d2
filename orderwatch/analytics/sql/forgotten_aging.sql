-- Uncollected lines by customer and age.
-- uses: current_lines
SELECT
    export_date,
    sold_to_party,
    CASE WHEN days >= 92 THEN '92+' WHEN days >= 29 THEN '29-91' WHEN days >= 8 THEN '8-28' ELSE '1-7' END AS age_band,
    count(*) AS line_count,
    count(DISTINCT item_index) AS item_count,
    sum(confirmed_quantity)::BIGINT AS quantity,
    max(days)::INT AS oldest_days
FROM (SELECT *, snapshot_date - confirmed_date AS days FROM current_lines WHERE forgotten)
GROUP BY ALL
