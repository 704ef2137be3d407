SELECT date, sku_id, category, units_sold, update_id FROM corrected_sales
