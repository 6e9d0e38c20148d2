-- The change report of every run, also of those whose snapshot a later run replaces.
-- uses: tracked_pairs
WITH flagged AS (
    SELECT
        *,
        requested_date + ((11 - isodow(requested_date)) % 7)::INT AS wanted_on,
        export_date + ((11 - isodow(export_date)) % 7)::INT AS next_thursday,
        previous_token IS NOT NULL AND previous_token <> token AS changed,
        previous_token IS NULL OR left(token, 10) < left(previous_token, 10) AS improved,
        confirmed_date > wanted_on AS overdue,
        overdue AND confirmed_date <> next_thursday AS waits,
        sold_to_party_text IN (SELECT sold_to_party_text FROM watchlist) AS watched
    FROM tracked_pairs
)
SELECT
    export_date, snapshot_date, item_index, so_mat_index, pl, sold_to_party_text, requested_date, confirmed_date,
    confirmed_quantity, total_stock,
    concat_ws(
        ', ',
        if(watched AND waits, 'watchlist_overdue', NULL),
        if(watched AND changed AND NOT improved AND overdue, 'watchlist_changed', NULL),
        if(waits AND total_stock > 0 AND wanted_on <= next_thursday, 'overdue+available', NULL)
    ) AS focus,
    open_qty, changed, improved, overdue, token, previous_token, trail
FROM flagged
