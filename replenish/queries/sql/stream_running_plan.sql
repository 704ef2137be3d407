SELECT sku_id, last_date, n_days, mean AS avg_daily_demand, demand_std,
    1.6448536269514722 * demand_std * sqrt(5) AS safety_stock_units,
    5 * mean + safety_stock_units AS reorder_point_units,
    quantity AS economic_order_qty_units
FROM demand
