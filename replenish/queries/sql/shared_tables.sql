-- Tables that the other files in this folder build on. Each of those follows as the main query.
WITH sales AS (
    SELECT DISTINCT date, sku_id, category, units_sold FROM daily_sales
),
dated_sales AS (
    SELECT *,
        month(date) * 100 + day(date) AS mmdd,
        (isodow(date) - 1)::INT AS day_of_week,
        (mmdd BETWEEN 1001 AND 1105 OR mmdd >= 1225 OR mmdd = 101)::INT AS is_sale_season,
        CASE
            WHEN mmdd BETWEEN 1001 AND 1015 OR mmdd BETWEEN 1020 AND 1105 THEN 1.0
            WHEN mmdd >= 1225 OR mmdd = 101 THEN 0.6
            ELSE 0.0
        END::DOUBLE AS promo_strength
    FROM sales
),
feature_rows AS (
    SELECT date, sku_id, category, units_sold,
        (lag(units_sold, 1) OVER series)::DOUBLE AS lag_1,
        (lag(units_sold, 2) OVER series)::DOUBLE AS lag_2,
        (lag(units_sold, 3) OVER series)::DOUBLE AS lag_3,
        (lag(units_sold, 7) OVER series)::DOUBLE AS lag_7,
        (lag(units_sold, 14) OVER series)::DOUBLE AS lag_14,
        avg(units_sold) OVER last_7 AS roll_mean_7,
        stddev_samp(units_sold) OVER last_7 AS roll_std_7,
        avg(units_sold) OVER last_14 AS roll_mean_14,
        stddev_samp(units_sold) OVER last_14 AS roll_std_14,
        avg(units_sold) OVER last_30 AS roll_mean_30,
        stddev_samp(units_sold) OVER last_30 AS roll_std_30,
        day_of_week,
        (day_of_week >= 5)::INT AS is_weekend,
        day(date)::INT AS day_of_month,
        month(date)::INT AS month,
        dayofyear(date)::INT AS day_of_year,
        is_sale_season
    FROM dated_sales
    WINDOW series AS (PARTITION BY sku_id ORDER BY date),
        last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        last_14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
        last_30 AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(units_sold) OVER last_30 = 30 AND category IS NOT NULL AND units_sold IS NOT NULL
),
split_rows AS (
    SELECT *,
        row_number() OVER (PARTITION BY sku_id ORDER BY date DESC)
            <= greatest(1, count(*) OVER (PARTITION BY sku_id) * 15 // 100) AS is_test
    FROM feature_rows
),
usable_lines AS (
    SELECT DISTINCT line_id, order_id, sku_id, ordered_at::DATE AS date, received_at, units
    FROM order_lines
    WHERE sku_id IS NOT NULL AND ordered_at IS NOT NULL AND units > 0
),
order_days AS (
    SELECT sku_id, date, sum(units)::BIGINT AS units_sold FROM usable_lines GROUP BY ALL
),
order_series AS (
    SELECT sku_id, date, coalesce(units_sold, 0) AS units_sold
    FROM (
        SELECT sku_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM order_days
        GROUP BY sku_id
    )
    LEFT JOIN order_days USING (sku_id, date)
),
winning_updates AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id, date) AS n_updates
    FROM (SELECT DISTINCT * FROM sales_updates)
    WHERE sku_id IS NOT NULL AND date IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY update_id = max(update_id) OVER (PARTITION BY sku_id, date)
),
corrected_sales AS (
    SELECT *, NULL::BIGINT AS update_id FROM sales ANTI JOIN winning_updates USING (sku_id, date)
    UNION ALL BY NAME
    SELECT date, sku_id, category, units_sold, update_id
    FROM winning_updates
    WHERE change_type = 'upsert'
),
line_fields AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE rtrim(f, ',') END, '')
            FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM sales_csv_lines
),
checked_lines AS (
    SELECT line.file_name, line.line_no, line.line_text,
        line.fields[list_position(header.fields, 'sku_id')] AS sku_id,
        line.fields[list_position(header.fields, 'category')] AS category,
        line.fields[list_position(header.fields, 'date')] AS date_text,
        line.fields[list_position(header.fields, 'units_sold')] AS units_text,
        try_cast(date_text AS DATE) AS date,
        try_cast(split_part(units_text, '.', 1) AS BIGINT) AS units_sold,
        CASE
            WHEN list_sort([
                f FOR f IN header.fields IF f IN ('category', 'date', 'sku_id', 'units_sold')
            ]) IS DISTINCT FROM ['category', 'date', 'sku_id', 'units_sold'] THEN 'bad_header'
            WHEN len(line.fields) IS DISTINCT FROM len(header.fields) THEN 'bad_shape'
            WHEN sku_id IS NULL THEN 'missing_sku'
            WHEN date IS NULL OR date::VARCHAR <> date_text OR len(date_text) <> 10 THEN 'bad_date'
            WHEN NOT regexp_full_match(units_text, '-?[0-9]{1,18}(\.0)?') THEN 'bad_units'
        END AS reason
    FROM line_fields AS line
    LEFT JOIN (SELECT * FROM line_fields WHERE line_no = 1) AS header USING (file_name)
    WHERE line.line_no > 1
),
issued AS (
    SELECT *, forecast_id = max(forecast_id) OVER (PARTITION BY sku_id, date) AS is_latest
    FROM (SELECT DISTINCT * FROM forecast_log)
),
predictions AS (
    SELECT *
    FROM issued UNPIVOT (prediction FOR model IN (
        naive_units AS 'Naive Baseline',
        forest_units AS 'RandomForest',
        boosting_units AS 'GradientBoosting'
    ))
),
scored AS (
    SELECT *, units_sold - prediction AS error, abs(error / nullif(units_sold, 0)) AS relative
    FROM predictions JOIN dated_sales USING (sku_id, date)
    WHERE units_sold IS NOT NULL
),
metrics AS (
    SELECT DISTINCT * FROM saved_metrics
),
demand AS (
    SELECT stats.*,
        CASE WHEN model IS NULL THEN demand_std ELSE rmse END AS sigma,
        coalesce(model, 'sales') AS sigma_source,
        1.6448536269514722 * sigma * sqrt(5) AS safety,
        sqrt(CASE WHEN mean >= 0 THEN 2 * 365 * mean * 50 / 8 END) AS quantity,
        round_even(5 * mean + safety, 0) AS reorder_point_units,
        round_even(quantity, 0) AS economic_order_qty_units
    FROM (
        SELECT sku_id, max(date) AS last_date, count(units_sold) AS n_days,
            avg(units_sold) AS mean, stddev_samp(units_sold) AS demand_std
        FROM sales
        GROUP BY sku_id
    ) AS stats
    LEFT JOIN (SELECT * FROM metrics WHERE model = 'RandomForest') USING (sku_id)
),
policies AS (
    SELECT *,
        CASE
            WHEN NOT (service_level > 0 AND service_level < 1) THEN 'bad_service_level'
            WHEN holding_cost <= 0 THEN 'bad_holding_cost'
            WHEN lead_time_days < 0 THEN 'bad_lead_time'
            WHEN order_cost < 0 THEN 'bad_order_cost'
            ELSE 'ok'
        END AS status
    FROM (
        SELECT policy_id, sku_id, valid_from,
            coalesce(lead_time_days, 5) AS lead_time_days,
            coalesce(service_level, 0.95) AS service_level,
            coalesce(order_cost, 50) AS order_cost,
            coalesce(holding_cost, 8) AS holding_cost
        FROM inventory_policies
    )
),
service_level_z AS (
    -- Newton's method on the series of the normal distribution function.
    SELECT service_level,
        list_reduce(
            range(40)::DOUBLE[],
            lambda z, step: z + (service_level - 0.5) * sqrt(2 * pi()) * exp(z * z / 2) - list_sum([
                pow(z, 2 * k + 1) * exp(k * ln(2) + lgamma(k + 1) - lgamma(2 * k + 2))
                FOR k IN range(100)
            ])
        ) AS z
    FROM (SELECT service_level FROM policies WHERE status = 'ok' UNION SELECT 0.95)
),
readings AS (
    SELECT DISTINCT *, on_hand + coalesce(on_order, 0) AS stock_position
    FROM stock_counts
    WHERE on_hand IS NOT NULL
),
current_stock AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY counted_at DESC, count_id DESC) = 1
),
five_day_windows AS (
    SELECT sku_id, date, is_sale_season, sum(units_sold) OVER five_days AS window_units
    FROM dated_sales
    WINDOW five_days AS (
        PARTITION BY sku_id ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 4 DAY FOLLOWING
    )
    QUALIFY count(units_sold) OVER five_days = 5
)
