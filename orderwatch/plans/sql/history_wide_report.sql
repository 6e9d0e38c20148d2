-- The earliest export's change report with its trails laid out by snapshot date.
-- uses: confirmation_change_report
WITH laid_out AS (
    SELECT *, (
        SELECT list(DISTINCT left(entry, 10) ORDER BY left(entry, 10) DESC)
        FROM (SELECT unnest(string_split(trail, ';')) AS entry FROM confirmation_change_report)
    ) AS dates
    FROM confirmation_change_report
)
SELECT
    item_index, so_mat_index, pl, sold_to_party_text, requested_date, confirmed_date, confirmed_quantity, total_stock,
    focus, open_qty, changed, improved, overdue,
    array_to_string(['Confirmation_' || dated FOR dated IN dates], ';') AS headers,
    array_to_string([split_part(split_part(trail, dated || '=', 2), ';', 1) FOR dated IN dates], ';') AS cells
FROM laid_out
