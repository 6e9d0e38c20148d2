-- Ordered materials without exactly one usable stock row.
-- uses: clean_lines, clean_stock, order_book
WITH ordered AS (
    SELECT
        *,
        (SELECT count(*) FROM clean_stock s WHERE s.export_date = o.export_date AND s.material = o.material) AS stock_rows
    FROM (SELECT export_date, material, count(*) AS line_count FROM clean_lines GROUP BY ALL) o
    JOIN (SELECT export_date, material, count(*) AS book_lines FROM order_book GROUP BY ALL) USING (export_date, material)
)
SELECT
    export_date,
    material,
    CASE
        WHEN stock_rows > 1 THEN 'repeated'
        WHEN material IN (SELECT s.material FROM stock s WHERE s.export_date = o.export_date) THEN 'incomplete'
        WHEN upper(trim(material, ' ')) IN (
            SELECT upper(trim(s.material, ' ')) FROM clean_stock s WHERE s.export_date = o.export_date
        ) THEN 'spelling'
        ELSE 'missing'
    END AS problem,
    stock_rows, line_count, book_lines
FROM ordered o
WHERE stock_rows <> 1
