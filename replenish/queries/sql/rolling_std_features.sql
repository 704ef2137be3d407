SELECT sku_id, date, units_sold,
    if(count(units_sold) OVER w7 = 7, stddev_samp(units_sold) OVER w7, NULL) AS roll_std_7,
    if(count(units_sold) OVER w14 = 14, stddev_samp(units_sold) OVER w14, NULL) AS roll_std_14,
    if(count(units_sold) OVER w30 = 30, stddev_samp(units_sold) OVER w30, NULL) AS roll_std_30
FROM sales
WINDOW series AS (PARTITION BY sku_id ORDER BY date),
    w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w30 AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
