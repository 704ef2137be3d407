SELECT sku_id, date, units_sold, roll_mean_30, roll_std_30,
    CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS direction, is_sale_season
FROM (
    SELECT *,
        avg(units_sold) OVER last_30 AS roll_mean_30,
        stddev_samp(units_sold) OVER last_30 AS roll_std_30,
        sum(units_sold) OVER last_30 AS total,
        sum(units_sold::HUGEINT * units_sold) OVER last_30 AS squares,
        30 * units_sold::HUGEINT - total AS gap
    FROM dated_sales
    WINDOW last_30 AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(units_sold) OVER last_30 = 30
)
WHERE gap * gap * 29 > 9 * 30 * (30 * squares - total * total)
