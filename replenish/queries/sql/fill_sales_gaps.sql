SELECT date, sku_id,
    CASE WHEN present THEN category
        ELSE last_value(category IGNORE NULLS) OVER (PARTITION BY sku_id ORDER BY date)
    END AS category,
    CASE WHEN present THEN units_sold ELSE 0 END AS units_sold,
    present IS NULL AS is_filled
FROM (
    SELECT sku_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales
    GROUP BY sku_id
)
LEFT JOIN (SELECT *, true AS present FROM sales) USING (sku_id, date)
