WITH known AS (
    SELECT sku_id, month_end, avg(units_sold) AS mean, stddev_samp(units_sold) AS demand_std
    FROM (SELECT DISTINCT sku_id, last_day(date) AS month_end FROM sales) JOIN sales USING (sku_id)
    WHERE date <= month_end
    GROUP BY ALL
),
terms AS (
    SELECT known.*, policy_id,
        coalesce(lead_time_days, 5) AS lead_time_days,
        coalesce(service_level, 0.95) AS service_level,
        2 * 365 * mean * coalesce(order_cost, 50) / coalesce(holding_cost, 8) AS squared
    FROM known
    LEFT JOIN policies
        ON policies.sku_id = known.sku_id AND status = 'ok' AND valid_from <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY known.sku_id, month_end ORDER BY valid_from DESC, policy_id DESC
    ) = 1
)
SELECT sku_id, month_end, policy_id, mean AS avg_daily_demand, demand_std,
    z * demand_std * sqrt(lead_time_days) AS safety_stock_units,
    mean * lead_time_days + safety_stock_units AS reorder_point_units,
    sqrt(if(squared >= 0, squared, NULL)) AS economic_order_qty_units
FROM terms JOIN service_level_z USING (service_level)
