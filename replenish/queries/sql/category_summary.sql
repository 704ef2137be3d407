SELECT category,
    round_even(avg(units_sold), 1) AS avg_daily_units,
    round_even(stddev_samp(units_sold), 1) AS std_dev,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units_2yr
FROM sales
WHERE category IS NOT NULL
GROUP BY category
