SELECT sku_id, reorder_point_units,
    count(window_units) AS n_windows,
    count(*) FILTER (window_units <= reorder_point_units) AS n_covered,
    n_covered / nullif(n_windows, 0) AS coverage,
    avg((window_units <= reorder_point_units)::INT) FILTER (is_sale_season = 1) AS sale_coverage
FROM demand LEFT JOIN five_day_windows USING (sku_id)
WHERE reorder_point_units IS NOT NULL
GROUP BY sku_id, reorder_point_units
