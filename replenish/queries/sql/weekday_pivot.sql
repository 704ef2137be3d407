WITH ranked AS (
    SELECT sku_id, row_number() OVER (ORDER BY sum(units_sold) DESC, sku_id) AS k
    FROM sales
    WHERE units_sold IS NOT NULL
    GROUP BY sku_id
)
SELECT day_of_week,
    dayname(DATE '2024-01-01' + day_of_week) AS weekday_name,
    (SELECT sku_id FROM ranked WHERE k = 1) AS sku_1,
    avg(units_sold) FILTER (k = 1) AS avg_units_1,
    (SELECT sku_id FROM ranked WHERE k = 2) AS sku_2,
    avg(units_sold) FILTER (k = 2) AS avg_units_2,
    (SELECT sku_id FROM ranked WHERE k = 3) AS sku_3,
    avg(units_sold) FILTER (k = 3) AS avg_units_3
FROM (SELECT unnest(range(7))::INT AS day_of_week)
LEFT JOIN (SELECT * FROM dated_sales JOIN ranked USING (sku_id)) USING (day_of_week)
GROUP BY day_of_week
