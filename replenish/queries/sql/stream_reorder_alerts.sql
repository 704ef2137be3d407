SELECT count_id, sku_id, counted_at, stock_position, reorder_point_units
FROM readings JOIN demand USING (sku_id)
WINDOW in_time AS (PARTITION BY sku_id ORDER BY counted_at, count_id)
QUALIFY stock_position <= reorder_point_units
    AND coalesce(lag(stock_position) OVER in_time > reorder_point_units, true)
