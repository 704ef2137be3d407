SELECT category, model, is_sale_season,
    count(*) AS n_pairs,
    sum(units_sold)::BIGINT AS actual_units,
    coalesce(sum(error) FILTER (error > 0), 0) AS under_units,
    coalesce(sum(-error) FILTER (error < 0), 0) AS over_units
FROM scored
WHERE is_latest AND category IS NOT NULL
GROUP BY ALL
