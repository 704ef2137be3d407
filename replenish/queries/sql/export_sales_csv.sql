SELECT row_number() OVER (ORDER BY sales.sku_id, date) AS row_no,
    date, nullif(sku_id, '') AS sku_id, nullif(category, '') AS category, units_sold
FROM sales
