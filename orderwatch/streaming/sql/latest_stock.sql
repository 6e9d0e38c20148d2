-- Each material's level in the latest export that lists it.
-- uses: clean_stock
SELECT material, export_date, max(total_stock) AS total_stock, count(*) AS stock_rows
FROM clean_stock
GROUP BY material, export_date
QUALIFY export_date = max(export_date) OVER (PARTITION BY material)
