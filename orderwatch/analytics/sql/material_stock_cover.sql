-- Open demand against stock per material.
-- uses: item_rollup
WITH demands AS (
    SELECT
        *,
        sum(demand) OVER (PARTITION BY export_date, material ORDER BY requested_date) AS so_far,
        least(
            greatest(floor(coalesce(max(total_stock) OVER (PARTITION BY export_date, material), 0)), 0),
            sum(demand) OVER (PARTITION BY export_date, material)
        )::BIGINT AS usable_stock
    FROM (SELECT *, order_quantity - delivery_quantity AS demand FROM item_rollup)
    WHERE demand > 0
)
SELECT
    export_date, material, count(*) AS item_count, sum(demand)::BIGINT AS open_demand, max(total_stock) AS total_stock,
    usable_stock, (sum(demand) - usable_stock)::BIGINT AS uncovered,
    min(requested_date) FILTER (so_far > usable_stock) AS runs_out_on
FROM demands
GROUP BY export_date, material, usable_stock
