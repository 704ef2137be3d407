SELECT sku_id, date, day_of_week,
    (day_of_week >= 5)::INT AS is_weekend,
    day(date)::INT AS day_of_month,
    month(date)::INT AS month,
    dayofyear(date)::INT AS day_of_year,
    is_sale_season,
    dayname(date) AS weekday_name
FROM dated_sales
