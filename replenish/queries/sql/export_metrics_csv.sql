SELECT
    row_number() OVER (
        ORDER BY metrics.sku_id,
            list_position(['Naive Baseline', 'RandomForest', 'GradientBoosting'], metrics.model),
            metrics.model
    ) AS row_no,
    nullif(sku_id, '') AS sku_id, nullif(model, '') AS model, mae, rmse, mape_pct
FROM metrics
