SELECT sku_id,
    count(*) FILTER (date > last_date) AS n_future_days,
    avg(forest_units) FILTER (date > last_date) AS forecast_daily_demand,
    sqrt(avg(pow(forest_units - units_sold, 2))) AS forecast_rmse,
    1.6448536269514722 * forecast_rmse * sqrt(5) AS safety_stock_units,
    5 * forecast_daily_demand + safety_stock_units AS reorder_point_units,
    sqrt(if(forecast_daily_demand >= 0, 2 * 365 * forecast_daily_demand * 50 / 8, NULL))
        AS economic_order_qty_units
FROM issued JOIN demand USING (sku_id) LEFT JOIN sales USING (sku_id, date)
WHERE is_latest AND forest_units IS NOT NULL
GROUP BY sku_id
HAVING n_future_days > 0
