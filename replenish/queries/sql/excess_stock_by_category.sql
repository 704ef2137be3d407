SELECT category,
    count(*) AS n_skus,
    count(*) FILTER (surplus > 0) AS n_overstocked,
    coalesce(sum(surplus) FILTER (surplus > 0), 0) AS excess_units,
    coalesce(sum(surplus * unit_cost) FILTER (surplus > 0), 0) AS excess_value
FROM (
    SELECT *, on_hand - (safety + quantity) AS surplus
    FROM demand JOIN current_stock USING (sku_id) JOIN sku_catalog USING (sku_id)
)
WHERE category IS NOT NULL AND surplus IS NOT NULL
GROUP BY category
