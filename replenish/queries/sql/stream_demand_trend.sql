SELECT category, window_end, sum(units)::BIGINT AS total_units, total_units / 7 AS avg_daily_units
FROM (SELECT *, date + unnest(range(7))::INT AS window_end FROM usable_lines)
JOIN sku_catalog USING (sku_id)
WHERE category IS NOT NULL
GROUP BY category, window_end
