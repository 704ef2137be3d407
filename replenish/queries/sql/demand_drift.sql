SELECT sku_id,
    mean AS history_mean,
    coalesce(units, 0) / span AS recent_mean,
    (recent_mean - mean) / (nullif(demand_std, 0) / sqrt(span)) AS drift_z,
    coalesce(abs(drift_z) > 3, recent_mean <> mean) AS drifted
FROM (SELECT *, (SELECT max(date) - min(date) + 1 FROM order_days) AS span FROM demand)
LEFT JOIN (SELECT sku_id, sum(units) AS units FROM usable_lines GROUP BY sku_id) USING (sku_id)
WHERE n_days >= 2 AND span IS NOT NULL
