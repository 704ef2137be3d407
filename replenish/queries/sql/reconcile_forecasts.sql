WITH base AS (
    SELECT issued.sku_id, issued.date, sku_catalog.category, forest_units AS base_units,
        (sum(units_sold) OVER peers)::DOUBLE AS category_base,
        base_units + (category_base - sum(forest_units) OVER peers) / (count(*) OVER peers + 1)
            AS reconciled_units
    FROM issued
    JOIN sales ON sales.sku_id = issued.sku_id AND sales.date = issued.date - 7
    JOIN sku_catalog ON sku_catalog.sku_id = issued.sku_id
    WHERE is_latest AND forest_units IS NOT NULL
        AND units_sold IS NOT NULL AND sku_catalog.category IS NOT NULL
    WINDOW peers AS (PARTITION BY sku_catalog.category, issued.date)
)
SELECT *, sum(reconciled_units) OVER (PARTITION BY category, date) AS category_reconciled FROM base
