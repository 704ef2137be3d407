SELECT sku_id,
    count(*) AS n_windows,
    list(window_units ORDER BY window_units)[(n_windows * 95 + 99) // 100]::BIGINT AS needed_units,
    reorder_point_units,
    needed_units - reorder_point_units AS shortfall_units
FROM five_day_windows JOIN demand USING (sku_id)
GROUP BY sku_id, reorder_point_units
