SELECT sku_id, date,
    units[1] AS lag_1, units[2] AS lag_2, units[3] AS lag_3, units[7] AS lag_7, units[14] AS lag_14,
    if(list_count(units[:7]) = 7, list_avg(units[:7]), NULL) AS roll_mean_7,
    if(list_count(units[:7]) = 7, list_stddev_samp(units[:7]), NULL) AS roll_std_7,
    if(list_count(units[:14]) = 14, list_avg(units[:14]), NULL) AS roll_mean_14,
    if(list_count(units[:14]) = 14, list_stddev_samp(units[:14]), NULL) AS roll_std_14,
    if(list_count(units[:30]) = 30, list_avg(units[:30]), NULL) AS roll_mean_30,
    if(list_count(units[:30]) = 30, list_stddev_samp(units[:30]), NULL) AS roll_std_30,
    (isodow(date) - 1)::INT AS day_of_week,
    (isodow(date) >= 6)::INT AS is_weekend,
    day(date)::INT AS day_of_month,
    month(date)::INT AS month,
    dayofyear(date)::INT AS day_of_year,
    (strftime(date, '%m%d') NOT BETWEEN '0102' AND '0930'
        AND strftime(date, '%m%d') NOT BETWEEN '1106' AND '1224')::INT AS is_sale_season
FROM (
    SELECT sku_id, max(date) + 1 AS date, list(units_sold::DOUBLE ORDER BY sales.date DESC) AS units
    FROM sales
    GROUP BY sku_id
)
