WITH versions AS (
    SELECT is_after, sku_id, date, category, units_sold,
        list_reverse(list(units_sold::HUGEINT) OVER last_30) AS earlier,
        [earlier[k] FOR k IN [1, 2, 3, 7, 14]] AS lags
    FROM (
        SELECT *, false AS is_after FROM sales
        UNION ALL BY NAME
        SELECT *, true AS is_after FROM corrected_sales
    )
    WINDOW last_30 AS (
        PARTITION BY is_after, sku_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
),
contents AS (
    -- Equal sums and sums of squares mean equal means and deviations.
    SELECT *, (
        category, units_sold, lags,
        [list_sum(earlier[:n]) FOR n IN [7, 14, 30]],
        [list_sum([x * x FOR x IN earlier[:n]]) FOR n IN [7, 14, 30]]
    ) AS content
    FROM versions
    WHERE category IS NOT NULL AND units_sold IS NOT NULL AND list_count(earlier) = 30
)
SELECT sku_id, date,
    CASE WHEN old.is_after IS NULL THEN 'insert' WHEN new.is_after IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    new.units_sold, new.lags[1]::DOUBLE AS lag_1, list_avg(new.earlier) AS roll_mean_30
FROM (SELECT * FROM contents WHERE NOT is_after) AS old
FULL JOIN (SELECT * FROM contents WHERE is_after) AS new USING (sku_id, date)
WHERE old.content IS DISTINCT FROM new.content
