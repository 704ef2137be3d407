SELECT sku_id, date, forecast_id, units_sold::DOUBLE AS actual, prediction, error AS residual
FROM scored
WHERE is_latest AND model = 'RandomForest'
