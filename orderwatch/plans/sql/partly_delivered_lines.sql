-- Confirmed lines that are due and of which goods have gone out.
-- uses: confirmed_lines
SELECT
    export_date, delivery_cutoff, item_index, material, sold_to_party, confirmed_date, order_quantity,
    confirmed_quantity, delivery_quantity, open_qty
FROM confirmed_lines
WHERE delivery_quantity > 0 AND confirmed_date <= delivery_cutoff
