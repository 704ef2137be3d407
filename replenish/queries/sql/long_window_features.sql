SELECT sku_id, date,
    (lag(units_sold, 28) OVER series)::DOUBLE AS lag_28,
    (lag(units_sold, 364) OVER series)::DOUBLE AS lag_364,
    if(count(units_sold) OVER last_91 = 91, avg(units_sold) OVER last_91, NULL) AS roll_mean_91,
    if(roll_mean_91 IS NULL, NULL, stddev_samp(units_sold) OVER last_91) AS roll_std_91,
    if(count(units_sold) OVER last_365 = 365, avg(units_sold) OVER last_365, NULL) AS roll_mean_365,
    if(roll_mean_365 IS NULL, NULL, stddev_samp(units_sold) OVER last_365) AS roll_std_365
FROM sales
WINDOW series AS (PARTITION BY sku_id ORDER BY date),
    last_91 AS (series ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING),
    last_365 AS (series ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING)
