SELECT policy_id, sku_id, lead_time_days, service_level, order_cost, holding_cost, status,
    status = 'ok' AND row_number() OVER newest_first = 1 AS is_current
FROM policies
WINDOW newest_first AS (PARTITION BY sku_id, status ORDER BY valid_from DESC, policy_id DESC)
