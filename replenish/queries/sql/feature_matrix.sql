SELECT sku_id, date, units_sold::DOUBLE AS target, is_test,
    [
        lag_1, lag_2, lag_3, lag_7, lag_14,
        roll_mean_7, roll_mean_14, roll_mean_30, roll_std_7, roll_std_14, roll_std_30,
        day_of_week, is_weekend, day_of_month, month, day_of_year, is_sale_season
    ] AS features
FROM split_rows
