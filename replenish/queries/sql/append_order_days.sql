WITH wanted AS (
    SELECT sku_id, category,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM order_days))::DATE
            AS date
    FROM (
        SELECT sku_id, arg_max(category, date) FILTER (category IS NOT NULL) AS category
        FROM sales
        GROUP BY sku_id
    )
)
SELECT *, 'history' AS origin FROM sales
UNION ALL
SELECT date, sku_id, category, coalesce(units_sold, 0), 'orders'
FROM (SELECT * FROM wanted ANTI JOIN sales USING (sku_id, date))
LEFT JOIN order_days USING (sku_id, date)
