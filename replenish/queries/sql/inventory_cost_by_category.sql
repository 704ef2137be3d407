SELECT category,
    count(*) AS n_skus,
    sum(365 * mean / quantity) AS orders_per_year,
    50 * orders_per_year AS ordering_cost,
    sum(quantity / 2 + safety) AS avg_stock_units,
    8 * avg_stock_units AS holding_cost,
    (ordering_cost + holding_cost) / sum(ordering_cost + holding_cost) OVER () AS cost_share
FROM demand JOIN sku_catalog USING (sku_id)
WHERE mean > 0 AND sigma IS NOT NULL AND category IS NOT NULL
GROUP BY category
