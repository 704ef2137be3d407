SELECT category, rival.model,
    count(*) AS n_skus,
    count(*) FILTER (rival.mae < naive.mae) AS mae_wins,
    count(*) FILTER (rival.rmse < naive.rmse) AS rmse_wins,
    count(*) FILTER (rival.mape_pct < naive.mape_pct) AS mape_wins,
    median(rival.rmse / naive.rmse) FILTER (naive.rmse > 0) AS median_rmse_ratio
FROM metrics AS rival JOIN metrics AS naive USING (sku_id) JOIN sku_catalog USING (sku_id)
WHERE naive.model = 'Naive Baseline' AND rival.model <> naive.model AND category IS NOT NULL
GROUP BY ALL
