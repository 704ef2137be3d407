WITH corrected AS (
    SELECT sku_id, avg(units_sold) AS mean,
        CASE WHEN count(model) > 0 THEN max(rmse) ELSE stddev_samp(units_sold) END AS sigma,
        1.6448536269514722 * sigma * sqrt(5) AS safety
    FROM corrected_sales
    LEFT JOIN (SELECT * FROM metrics WHERE model = 'RandomForest') USING (sku_id)
    GROUP BY sku_id
)
SELECT sku_id,
    round_even(mean, 1) AS avg_daily_demand,
    round_even(sigma, 1) AS forecast_rmse,
    round_even(safety, 0) AS safety_stock_units,
    round_even(5 * mean + safety, 0) AS reorder_point_units,
    round_even(sqrt(if(mean >= 0, 2 * 365 * mean * 50 / 8, NULL)), 0) AS economic_order_qty_units,
    sku_id IN (SELECT sku_id FROM winning_updates) AS refreshed
FROM corrected
