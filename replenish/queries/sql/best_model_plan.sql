WITH best AS (
    SELECT *, list_position(['Naive Baseline', 'RandomForest', 'GradientBoosting'], model) AS place
    FROM metrics
    WHERE rmse IS NOT NULL AND place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY rmse, place) = 1
),
chosen AS (
    SELECT *, coalesce(rmse, demand_std) AS error, 1.6448536269514722 * error * sqrt(5) AS buffer
    FROM demand LEFT JOIN best USING (sku_id)
)
SELECT sku_id, model,
    round_even(mean, 1) AS avg_daily_demand,
    round_even(error, 1) AS forecast_rmse,
    round_even(buffer, 0) AS safety_stock_units,
    round_even(5 * mean + buffer, 0) AS reorder_point_units,
    economic_order_qty_units
FROM chosen
