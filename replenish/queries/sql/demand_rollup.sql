WITH months AS (
    SELECT rollup_level, member, date_trunc('month', date)::DATE AS month_start,
        count(*) AS n_rows, sum(units_sold)::BIGINT AS total_units
    FROM (
        SELECT date, units_sold,
            unnest(['sku', 'category', 'total']) AS rollup_level,
            unnest([sku_id, category, 'all']) AS member
        FROM sales
    )
    WHERE member IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.total_units / earlier.total_units - 1 AS yoy_growth
FROM months AS this
LEFT JOIN months AS earlier
    ON (earlier.rollup_level, earlier.member) = (this.rollup_level, this.member)
    AND earlier.month_start = this.month_start - INTERVAL 12 MONTH
    AND earlier.total_units > 0
