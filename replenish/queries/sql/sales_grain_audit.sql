SELECT sku_id,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS n_days,
    max(n_rows) - n_days AS repeated_rows,
    last_date - first_date + 1 - n_days AS missing_days,
    coalesce(max(step) - 1, 0) AS longest_gap,
    n_days - count(units_sold) AS null_units,
    count(*) FILTER (units_sold < 0) AS negative_units,
    n_days - count(category) AS null_categories,
    count(DISTINCT category) AS n_categories,
    n_categories = 1
        AND repeated_rows + missing_days + null_units + negative_units + null_categories = 0
        AS is_clean
FROM (SELECT *, date - lag(date) OVER (PARTITION BY sku_id ORDER BY date) AS step FROM sales)
JOIN (SELECT sku_id, count(*) AS n_rows FROM daily_sales GROUP BY sku_id) USING (sku_id)
GROUP BY sku_id
