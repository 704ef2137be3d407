SELECT (SELECT count(*) FROM daily_sales) AS n_rows,
    count(*) AS n_sku_days,
    count(DISTINCT sku_id) AS n_skus,
    min(date) AS first_date,
    max(date) AS last_date,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units
FROM sales
