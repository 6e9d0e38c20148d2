-- The moves of each item's promised completion date.
-- uses: item_rollup
SELECT
    item_index,
    last(sold_to_party ORDER BY export_date) AS sold_to_party,
    last(material ORDER BY export_date) AS material,
    count(*) AS promise_count,
    first(confirmed_date ORDER BY export_date) AS first_promise,
    last(confirmed_date ORDER BY export_date) AS last_promise,
    count(*) FILTER (moved > 0) AS delays,
    count(*) FILTER (moved < 0) AS advances,
    coalesce(max(moved) FILTER (moved > 0), 0)::INT AS worst_delay_days,
    coalesce(sum(moved), 0)::INT AS net_slip_days
FROM (
    SELECT *, confirmed_date - lag(confirmed_date) OVER (PARTITION BY item_index ORDER BY export_date) AS moved
    FROM item_rollup
    WHERE confirmed_date IS NOT NULL
)
GROUP BY item_index
