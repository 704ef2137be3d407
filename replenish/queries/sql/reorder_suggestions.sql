SELECT sku_id, count_id, stock_position, reorder_point_units,
    (ceil((reorder_point_units + 1 - stock_position) / economic_order_qty_units)
        * economic_order_qty_units)::BIGINT AS order_units
FROM demand JOIN current_stock USING (sku_id)
WHERE economic_order_qty_units > 0 AND stock_position <= reorder_point_units
