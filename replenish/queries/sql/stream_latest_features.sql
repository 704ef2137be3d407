SELECT sku_id, date,
    units[1] AS lag_1, units[2] AS lag_2, units[3] AS lag_3, units[7] AS lag_7, units[14] AS lag_14,
    if(len(units) >= 7, list_avg(units[:7]), NULL) AS roll_mean_7,
    if(len(units) >= 7, list_stddev_samp(units[:7]), NULL) AS roll_std_7,
    if(len(units) >= 14, list_avg(units[:14]), NULL) AS roll_mean_14,
    if(len(units) >= 14, list_stddev_samp(units[:14]), NULL) AS roll_std_14,
    if(len(units) >= 30, list_avg(units[:30]), NULL) AS roll_mean_30,
    if(len(units) >= 30, list_stddev_samp(units[:30]), NULL) AS roll_std_30
FROM (
    SELECT sku_id, max(date) + 1 AS date,
        list(units_sold::DOUBLE ORDER BY order_series.date DESC) AS units
    FROM order_series
    GROUP BY sku_id
)
