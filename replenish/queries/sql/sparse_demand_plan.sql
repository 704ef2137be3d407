WITH shipped AS (
    SELECT l_partkey AS product_id, l_shipdate::DATE AS date, sum(l_quantity) AS units
    FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL
        AND isfinite(l_quantity) AND l_quantity > 0
    GROUP BY ALL
)
SELECT product_id,
    count(*) AS n_days,
    count(units) AS n_demand_days,
    avg(coalesce(units, 0)) AS avg_daily_demand,
    stddev_samp(coalesce(units, 0)) AS demand_std,
    1.6448536269514722 * demand_std * sqrt(5) AS safety_stock_units,
    5 * avg_daily_demand + safety_stock_units AS reorder_point_units,
    sqrt(2 * 365 * avg_daily_demand * 50 / 8) AS economic_order_qty_units
FROM (
    SELECT product_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM shipped
    GROUP BY product_id
)
LEFT JOIN shipped USING (product_id, date)
GROUP BY product_id
