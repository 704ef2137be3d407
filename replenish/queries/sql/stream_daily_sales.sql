SELECT sku_id, date,
    sum(units)::BIGINT AS units_sold,
    count(*) AS n_lines,
    count(*) FILTER (received_at::DATE > date) AS n_late_lines
FROM usable_lines
GROUP BY ALL
