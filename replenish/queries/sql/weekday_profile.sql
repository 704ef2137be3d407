SELECT sku_id, day_of_week,
    dayname(DATE '2024-01-01' + day_of_week) AS weekday_name,
    count(units_sold) AS n_days,
    avg(units_sold) AS avg_units
FROM (SELECT sku_id, unnest(range(7))::INT AS day_of_week FROM sales GROUP BY sku_id)
LEFT JOIN dated_sales USING (sku_id, day_of_week)
GROUP BY sku_id, day_of_week
