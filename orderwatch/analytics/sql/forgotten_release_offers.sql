-- Every uncollected unit given to the wanted unit of equal number.
-- uses: current_lines, reported_items
WITH givers AS (
    SELECT export_date, material, item_index, min(confirmed_date) AS since, sum(confirmed_quantity)::BIGINT AS units
    FROM (
        SELECT DISTINCT export_date, material, item_index, token, confirmed_date, confirmed_quantity
        FROM current_lines ANTI JOIN reported_items USING (export_date, item_index)
        WHERE forgotten AND confirmed_quantity > 0
    )
    GROUP BY export_date, material, item_index
), offered AS (
    SELECT *, row_number() OVER (PARTITION BY export_date, material ORDER BY since, item_index) AS unit_no
    FROM (SELECT export_date, material, item_index, since, unnest(range(units)) FROM givers)
), wanted AS (
    SELECT *, row_number() OVER (PARTITION BY export_date, material ORDER BY requested_date, item_index) AS unit_no
    FROM (SELECT export_date, material, item_index, requested_date, unnest(range(not_confirmed)) FROM reported_items)
)
SELECT export_date, material, o.item_index AS giver_item_index, w.item_index AS taker_item_index, count(*) AS units
FROM offered o JOIN wanted w USING (export_date, material, unit_no)
GROUP BY ALL
