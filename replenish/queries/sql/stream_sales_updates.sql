SELECT sku_id, date, update_id,
    change_type = 'delete' AS is_deleted,
    if(is_deleted, NULL, category) AS category,
    if(is_deleted, NULL, units_sold) AS units_sold,
    n_updates
FROM winning_updates
