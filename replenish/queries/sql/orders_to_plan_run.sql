WITH days AS (
    SELECT *,
        units_sold - lag(units_sold) OVER (PARTITION BY sku_id ORDER BY date) AS change,
        row_number() OVER (PARTITION BY sku_id ORDER BY date DESC)
            <= greatest(1, (count(*) OVER (PARTITION BY sku_id) - 30) * 15 // 100) AS is_test
    FROM order_series LEFT JOIN sku_catalog USING (sku_id)
),
ordered AS (
    SELECT sku_id, avg(units_sold) AS mean,
        CASE WHEN count(category) > 30
            THEN round_even(sqrt(avg(pow(change, 2)) FILTER (is_test)), 2)
            ELSE stddev_samp(units_sold)
        END AS sigma,
        1.6448536269514722 * sigma * sqrt(5) AS safety
    FROM days
    GROUP BY sku_id
)
SELECT sku_id,
    round_even(mean, 1) AS avg_daily_demand,
    round_even(round(sigma, 12), 1) AS forecast_rmse,
    round_even(safety, 0) AS safety_stock_units,
    round_even(5 * mean + safety, 0) AS reorder_point_units,
    round_even(sqrt(2 * 365 * mean * 50 / 8), 0) AS economic_order_qty_units,
    0.95::DOUBLE AS service_level_target,
    5 AS lead_time_days
FROM ordered
