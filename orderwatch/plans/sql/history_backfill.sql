-- The rows of the runs whose snapshot no later run replaces.
-- uses: change_rows
SELECT * FROM change_rows QUALIFY export_date = max(export_date) OVER (PARTITION BY snapshot_date)
