SELECT sku_id, model, count(*) AS n_days,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, 100 * avg(relative) AS mape_pct
FROM scored
WHERE is_latest
GROUP BY ALL
