SELECT date, sku_id, category, units_sold FROM order_series LEFT JOIN sku_catalog USING (sku_id)
