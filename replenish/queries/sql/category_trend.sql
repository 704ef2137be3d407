SELECT category, date,
    count(*) AS n_skus,
    sum(units_sold)::BIGINT AS total_units,
    CASE WHEN date - 6 >= min(date) OVER (PARTITION BY category) THEN
        sum(total_units) OVER (PARTITION BY category ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
    END / 7 AS trend_7
FROM sales
WHERE category IS NOT NULL AND units_sold IS NOT NULL
GROUP BY category, date
