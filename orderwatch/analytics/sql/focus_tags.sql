-- The kept pairs with their flags and tags.
-- uses: promise_matching
WITH flagged AS (
    SELECT
        *,
        requested_date + ((11 - isodow(requested_date)) % 7)::INT AS wanted_on,
        export_date + ((11 - isodow(export_date)) % 7)::INT AS next_thursday,
        previous_token IS NOT NULL AND previous_token <> token AS changed,
        previous_token IS NULL OR left(token, 10) < left(previous_token, 10) AS improved,
        confirmed_date > wanted_on AS overdue,
        confirmed_date = next_thursday AS next_delivery,
        sold_to_party_text IN (SELECT sold_to_party_text FROM watchlist) AS watched
    FROM promise_matching
    WHERE outcome = 'kept'
)
SELECT
    export_date, item_index, so_mat_index, pl, sold_to_party_text, requested_date, confirmed_date, confirmed_quantity,
    total_stock, token, previous_token, changed, improved, overdue, next_delivery,
    concat_ws(
        ', ',
        if(watched AND overdue AND NOT next_delivery, 'watchlist_overdue', NULL),
        if(watched AND changed AND NOT improved AND overdue, 'watchlist_changed', NULL),
        if(overdue AND NOT next_delivery AND total_stock > 0 AND wanted_on <= next_thursday, 'overdue+available', NULL)
    ) AS focus
FROM flagged
