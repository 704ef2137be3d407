SELECT sku_id, date, units_sold,
    (lag(units_sold, 1) OVER series)::DOUBLE AS lag_1,
    (lag(units_sold, 2) OVER series)::DOUBLE AS lag_2,
    (lag(units_sold, 3) OVER series)::DOUBLE AS lag_3,
    (lag(units_sold, 7) OVER series)::DOUBLE AS lag_7,
    (lag(units_sold, 14) OVER series)::DOUBLE AS lag_14
FROM sales
WINDOW series AS (PARTITION BY sku_id ORDER BY date)
