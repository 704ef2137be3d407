SELECT sku_id,
    max(date) - min(date) + 1 - (count(*) - count(units_sold)) AS n_days,
    count(sold) AS n_demand_days,
    n_days / nullif(n_demand_days, 0) AS mean_interval,
    var_samp(sold) / pow(avg(sold), 2) AS squared_variation,
    CASE
        WHEN n_demand_days = 0 THEN 'none'
        WHEN n_demand_days = 1 THEN 'single'
        WHEN mean_interval > 1.32 THEN if(squared_variation > 0.49, 'lumpy', 'intermittent')
        ELSE if(squared_variation > 0.49, 'erratic', 'smooth')
    END AS pattern
FROM (SELECT *, if(units_sold > 0, units_sold, NULL) AS sold FROM sales)
GROUP BY sku_id
