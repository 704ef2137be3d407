SELECT date_trunc('week', date)::DATE AS week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY sum(units) DESC, sku_id))::INT
        AS sales_rank,
    sku_id,
    sum(units)::BIGINT AS est_units,
    (sum(est_units) OVER (PARTITION BY week_start))::BIGINT AS week_units
FROM usable_lines
GROUP BY week_start, sku_id
QUALIFY sales_rank <= 20
