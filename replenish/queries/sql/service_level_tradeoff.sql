SELECT sku_id, service_pct, lead_time_days,
    z * sigma * sqrt(lead_time_days) AS safety_stock_units,
    mean * lead_time_days + safety_stock_units AS reorder_point_units,
    8 * safety_stock_units AS safety_cost
FROM (
    SELECT *,
        unnest([90, 95, 99]) AS service_pct,
        unnest([1.2815515655446004, 1.6448536269514722, 2.3263478740408408]) AS z
    FROM (SELECT *, unnest([2, 5, 10]) AS lead_time_days FROM demand)
)
WHERE mean IS NOT NULL AND sigma IS NOT NULL
