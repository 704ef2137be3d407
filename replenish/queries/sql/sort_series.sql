SELECT * FROM sales ORDER BY sku_id, date
