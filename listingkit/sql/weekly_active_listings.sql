-- Distinct SKUs per Monday-starting week and category.
SELECT CAST(date_trunc('week', date_ingested) AS DATE) AS week_start, category, CAST(count(DISTINCT sku) AS BIGINT) AS active_skus
FROM bronze_listings WHERE sku NOT IN ('N/A', '') GROUP BY 1, 2
