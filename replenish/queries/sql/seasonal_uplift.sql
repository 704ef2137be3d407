SELECT sku_id, ordinary_mean,
    CASE WHEN ordinary_mean > 0 THEN weekend / ordinary_mean END AS weekend_uplift,
    CASE WHEN ordinary_mean > 0 THEN peak / ordinary_mean END AS peak_uplift,
    CASE WHEN ordinary_mean > 0 THEN year_end / ordinary_mean END AS year_end_uplift
FROM (
    SELECT sku_id,
        avg(units_sold) FILTER (promo_strength = 0 AND day_of_week < 5) AS ordinary_mean,
        avg(units_sold) FILTER (promo_strength = 0 AND day_of_week >= 5) AS weekend,
        avg(units_sold) FILTER (promo_strength = 1) AS peak,
        avg(units_sold) FILTER (promo_strength = 0.6) AS year_end
    FROM dated_sales
    GROUP BY sku_id
)
