SELECT sku_id, last_date, n_days, mean AS avg_daily_demand, 365 * mean AS annual_demand, demand_std
FROM demand
