SELECT sku_id, date, 'Naive Baseline' AS model, units_sold::DOUBLE AS actual, lag_1 AS prediction
FROM split_rows
WHERE is_test
