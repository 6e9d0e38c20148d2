-- The items of the unconfirmed report, with all their columns.
-- uses: item_rollup
SELECT *
FROM item_rollup
WHERE not_confirmed > 0 AND requested_date <= export_date + 42 AND created_on <= export_date - 14
