SELECT sku_id, date,
    count(promo_id) AS n_campaigns,
    first(promo_id ORDER BY coalesce(strength, 0) DESC, promo_id) AS promo_id,
    max(coalesce(strength, 0)) AS promo_strength
FROM dated_sales AS sold
LEFT JOIN promo_calendar AS campaign
    ON (campaign.category IS NULL OR campaign.category = sold.category)
    AND CASE WHEN start_mmdd <= end_mmdd THEN mmdd BETWEEN start_mmdd AND end_mmdd
        ELSE mmdd >= start_mmdd OR mmdd <= end_mmdd END
GROUP BY sku_id, date
