SELECT sku_id, total_units, sales_rank, upto / overall AS cumulative_share,
    CASE
        WHEN (upto - total_units) * 100 < overall * 80 THEN 'A'
        WHEN (upto - total_units) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS volume_class,
    variability
FROM (
    SELECT sku_id,
        sum(units_sold)::BIGINT AS total_units,
        stddev_samp(units_sold) / avg(units_sold) AS variability,
        row_number() OVER (ORDER BY total_units DESC, sku_id) AS sales_rank,
        sum(total_units) OVER (ORDER BY total_units DESC, sku_id) AS upto,
        sum(total_units) OVER () AS overall
    FROM sales
    GROUP BY sku_id
    HAVING total_units > 0
)
