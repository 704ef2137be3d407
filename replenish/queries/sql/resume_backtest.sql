SELECT sku_id, 'Naive Baseline' AS model,
    count(*) AS n_test,
    avg(abs(units_sold - lag_1)) AS mae,
    sqrt(avg(pow(units_sold - lag_1, 2))) AS rmse,
    100 * avg(abs((units_sold - lag_1) / nullif(units_sold, 0))) AS mape_pct
FROM split_rows
WHERE is_test
GROUP BY sku_id
