-- The first five uncollected lines of each export.
-- uses: current_lines
SELECT
    export_date,
    row_number() OVER (
        PARTITION BY export_date ORDER BY item_index, confirmed_date, token, material, sold_to_party_text
    )::INT AS place,
    item_index, confirmed_date, token, material, sold_to_party_text,
    count(*) OVER (PARTITION BY export_date) AS forgotten_lines
FROM current_lines
WHERE forgotten
QUALIFY place <= 5
