-- Stock rows without a blank.
SELECT *
FROM stock
WHERE material IS NOT NULL AND base_unit IS NOT NULL AND isfinite(total_stock) AND isfinite(total_value)
