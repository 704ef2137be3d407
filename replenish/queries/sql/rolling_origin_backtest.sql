SELECT sku_id, date_trunc('month', date)::DATE AS month_start, model,
    count(*) AS n_days,
    avg(abs(units_sold - prediction)) AS mae,
    sqrt(avg(pow(units_sold - prediction, 2))) AS rmse,
    100 * avg(abs((units_sold - prediction) / nullif(units_sold, 0))) AS mape_pct
FROM feature_rows UNPIVOT (prediction FOR model IN (lag_1, lag_7, roll_mean_7))
GROUP BY ALL
