-- Materials back in stock while items are short of them.
-- uses: clean_stock, item_rollup, exports
WITH levels AS (
    SELECT export_date, material, max(total_stock) AS total_stock
    FROM clean_stock SEMI JOIN exports USING (export_date)
    GROUP BY export_date, material
), refills AS (
    SELECT material, e.export_date AS empty_on, min(f.export_date) AS export_date
    FROM levels e JOIN levels f USING (material)
    WHERE e.total_stock <= 0 AND f.total_stock > 0 AND f.export_date > e.export_date
    GROUP BY material, e.export_date
), waiting AS (
    SELECT export_date, material, count(*) AS short_items, sum(not_confirmed)::BIGINT AS not_confirmed
    FROM item_rollup
    WHERE not_confirmed > 0
    GROUP BY export_date, material
)
SELECT
    export_date, material, total_stock, min(empty_on) AS empty_since, short_items, not_confirmed,
    total_stock >= not_confirmed AS coverable
FROM levels JOIN refills USING (export_date, material) JOIN waiting USING (export_date, material)
GROUP BY ALL
