-- Stock granted to the overdue items that are tagged as available.
-- uses: current_lines, focus_tags, order_book
WITH tokens AS (
    SELECT export_date, material, item_index, token, confirmed_quantity, min(requested_date) AS requested_date
    FROM current_lines
    SEMI JOIN (FROM focus_tags WHERE contains(focus, 'overdue+available')) USING (export_date, item_index, token)
    GROUP BY export_date, material, item_index, token, confirmed_quantity
), claims AS (
    SELECT export_date, material, item_index, min(requested_date) AS requested_date, sum(confirmed_quantity)::BIGINT AS claim
    FROM tokens
    GROUP BY export_date, material, item_index
    HAVING claim > 0
), supplies AS (
    SELECT export_date, material, greatest(floor(coalesce(max(total_stock), 0)), 0) AS supply
    FROM order_book
    GROUP BY export_date, material
)
SELECT
    export_date, material, item_index, row_number() OVER queue AS place, requested_date, claim,
    (least(supply, sum(claim) OVER queue) - least(supply, sum(claim) OVER queue - claim))::BIGINT AS granted
FROM claims JOIN supplies USING (export_date, material)
WINDOW queue AS (PARTITION BY export_date, material ORDER BY requested_date, item_index)
