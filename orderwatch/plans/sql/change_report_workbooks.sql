-- What importing the change reports of all runs gives back.
-- uses: history_backfill
SELECT snapshot_date, item_index, so_mat_index, token, trail FROM history_backfill
