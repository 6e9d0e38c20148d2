-- When each order can go out in full, and what holds it up.
-- uses: item_rollup
WITH items AS (
    SELECT *, not_confirmed > 0 OR confirmed_date IS NULL AS unsettled FROM item_rollup
), documents AS (
    SELECT
        export_date,
        sales_document,
        count(*) AS item_count,
        count(*) FILTER (unsettled) AS unsettled_items,
        max(requested_date + ((11 - isodow(requested_date)) % 7)::INT) AS wanted_on,
        if(bool_or(unsettled), NULL, max(confirmed_date + ((11 - isodow(confirmed_date)) % 7)::INT)) AS complete_on,
        coalesce(
            first(item_index ORDER BY not_confirmed DESC, item_index) FILTER (unsettled),
            first(item_index ORDER BY confirmed_date DESC, item_index)
        ) AS blocking_item
    FROM items
    GROUP BY export_date, sales_document
)
SELECT * EXCLUDE (blocking_item), (complete_on - wanted_on)::INT AS days_late, blocking_item FROM documents
