-- Every current line of the earliest export as a new promise.
-- uses: current_lines, exports
SELECT
    export_date, snapshot_date, item_index, so_mat_index, pl, sold_to_party_text, requested_date, confirmed_date,
    confirmed_quantity, total_stock,
    concat_ws(
        ', ',
        if(waits AND sold_to_party_text IN (SELECT sold_to_party_text FROM watchlist), 'watchlist_overdue', NULL),
        if(waits AND total_stock > 0 AND requested_date <= next_thursday, 'overdue+available', NULL)
    ) AS focus,
    open_qty, false AS changed, true AS improved, overdue, token, NULL::VARCHAR AS previous_token,
    strftime(snapshot_date, '%Y.%m.%d=') || token AS trail
FROM (
    SELECT
        *,
        export_date + ((11 - isodow(export_date)) % 7)::INT AS next_thursday,
        overdue AND confirmed_date <> next_thursday AS waits
    FROM current_lines
    WHERE export_date = (SELECT min(export_date) FROM exports)
)
