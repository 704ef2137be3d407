SELECT received_at::DATE AS date,
    count(DISTINCT line_id) AS n_lines,
    count(*) - n_lines AS n_repeats,
    count(DISTINCT line_id) FILTER (sku_id IS NULL) AS n_missing_sku,
    count(DISTINCT line_id) FILTER (sku_id IS NOT NULL AND ordered_at IS NULL) AS n_missing_time,
    count(DISTINCT line_id) FILTER (keyed AND coalesce(units, 0) = 0) AS n_no_units,
    count(DISTINCT line_id) FILTER (keyed AND units < 0) AS n_returns,
    count(DISTINCT line_id) FILTER (usable) AS n_usable,
    count(DISTINCT line_id) FILTER (usable AND received_at::DATE > ordered_at::DATE) AS n_late,
    count(DISTINCT line_id) FILTER (usable AND NOT listed) AS n_unlisted
FROM (
    SELECT *,
        sku_id IS NOT NULL AND ordered_at IS NOT NULL AS keyed,
        line_id IN (SELECT line_id FROM usable_lines) AS usable,
        sku_id IN (SELECT sku_id FROM sku_catalog) AS listed
    FROM order_lines
)
GROUP BY date
