SELECT sku_id, n_days, mean AS avg_daily_demand, 365 * mean AS annual_demand,
    demand_std, sigma, sigma_source
FROM demand
