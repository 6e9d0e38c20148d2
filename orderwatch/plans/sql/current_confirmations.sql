-- The live promises of each export.
-- uses: current_lines
SELECT
    export_date, snapshot_date, item_index, so_mat_index, material, pl, sold_to_party, sold_to_party_text,
    requested_date, confirmed_date, confirmed_quantity, open_qty, total_stock, token, forgotten
FROM current_lines
