SELECT sku_id, date, units_sold,
    CASE WHEN count(units_sold) OVER week = 7 THEN avg(units_sold) OVER week END AS trend_7
FROM sales
WINDOW week AS (PARTITION BY sku_id ORDER BY date ROWS 6 PRECEDING)
