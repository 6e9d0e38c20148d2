-- Each controller's ten most urgent reported items.
-- uses: reported_items
SELECT
    export_date,
    mrp_controller,
    row_number() OVER (
        PARTITION BY export_date, mrp_controller ORDER BY requested_date, not_confirmed DESC, item_index
    )::INT AS place,
    item_index, material, requested_date, (requested_date - export_date)::INT AS days_to_request, not_confirmed,
    total_stock,
    count(*) OVER (PARTITION BY export_date, mrp_controller) AS reported_items
FROM reported_items
QUALIFY place <= 10
