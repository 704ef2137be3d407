SELECT sku_id, date, units_sold, is_sale_season, promo_strength FROM dated_sales
