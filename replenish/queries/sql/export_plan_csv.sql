SELECT row_number() OVER (ORDER BY demand.sku_id) AS row_no,
    nullif(sku_id, '') AS sku_id,
    round_even(mean, 1) AS avg_daily_demand,
    round_even(sigma, 1) AS forecast_rmse,
    round_even(safety, 0) AS safety_stock_units,
    reorder_point_units,
    economic_order_qty_units,
    0.95::DOUBLE AS service_level_target,
    5 AS lead_time_days
FROM demand
