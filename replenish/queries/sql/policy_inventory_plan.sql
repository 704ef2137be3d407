WITH terms AS (
    SELECT sku_id, mean, sigma, policy_id,
        coalesce(lead_time_days, 5) AS lead_time_days,
        coalesce(service_level, 0.95) AS service_level,
        2 * 365 * mean * coalesce(order_cost, 50) / coalesce(holding_cost, 8) AS squared
    FROM demand LEFT JOIN (SELECT * FROM policies WHERE status = 'ok') USING (sku_id)
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY valid_from DESC, policy_id DESC) = 1
)
SELECT sku_id, policy_id, lead_time_days, service_level, z,
    round_even(z * sigma * sqrt(lead_time_days), 0) AS safety_stock_units,
    round_even(mean * lead_time_days + z * sigma * sqrt(lead_time_days), 0) AS reorder_point_units,
    round_even(sqrt(if(squared >= 0, squared, NULL)), 0) AS economic_order_qty_units
FROM terms JOIN service_level_z USING (service_level)
