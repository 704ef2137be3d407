WITH tagged AS (
    SELECT sku_id, sold.category, units_sold, day_of_week >= 5 AS weekend, is_sale_season, promo_id
    FROM dated_sales AS sold
    LEFT JOIN promo_calendar AS campaign
        ON (campaign.category IS NULL OR campaign.category = sold.category)
        AND CASE WHEN start_mmdd <= end_mmdd THEN mmdd BETWEEN start_mmdd AND end_mmdd
            ELSE mmdd >= start_mmdd OR mmdd <= end_mmdd END
    WHERE units_sold IS NOT NULL
)
SELECT promo_id, category,
    count(*) AS n_sku_days,
    sum(units_sold)::BIGINT AS units_sold,
    count(usual) AS n_compared,
    sum(usual) AS usual_units,
    if(sum(usual) > 0, sum(units_sold) FILTER (usual IS NOT NULL) / sum(usual), NULL) AS lift
FROM tagged
LEFT JOIN (
    SELECT sku_id, weekend, is_sale_season, avg(units_sold) AS usual
    FROM tagged
    WHERE promo_id IS NULL
    GROUP BY ALL
) USING (sku_id, weekend, is_sale_season)
WHERE promo_id IS NOT NULL
GROUP BY promo_id, category
