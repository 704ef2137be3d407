SELECT sku_id, counted_at, on_hand,
    greatest(on_hand, 0) / mean AS days_on_hand,
    greatest(stock_position, 0) / mean AS days_with_orders,
    days_with_orders < 5 AS runs_out
FROM demand JOIN current_stock USING (sku_id)
WHERE mean > 0
