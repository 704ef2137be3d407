WITH labels AS (
    SELECT DISTINCT ON (p_partkey) p_partkey, p_brand, p_type
    FROM part
    ORDER BY p_partkey, p_brand DESC NULLS LAST, p_type DESC NULLS LAST
), shipped AS (
    SELECT l_shipdate::DATE AS date,
        coalesce(p_brand, '(unknown)') || ' ' || coalesce(p_type, '(unknown)') AS sku_id,
        coalesce(p_type, '(unknown)') AS category,
        sum(l_quantity) AS units_sold
    FROM lineitem LEFT JOIN labels ON l_partkey = p_partkey
    WHERE date IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0
    GROUP BY ALL
)
SELECT date, sku_id, category, coalesce(units_sold, 0) AS units_sold
FROM (
    SELECT sku_id, category,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM shipped
    GROUP BY sku_id, category
)
LEFT JOIN shipped USING (sku_id, category, date)
