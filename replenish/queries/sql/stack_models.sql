SELECT forecast_id, sku_id, date, model, prediction, is_latest FROM predictions
