SELECT model, (date - issued_at::DATE)::INT AS horizon_days, count(*) AS n_pairs,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, 100 * avg(relative) AS mape_pct
FROM scored
GROUP BY ALL
