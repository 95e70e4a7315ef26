-- Per day: distinct cards and distinct listing ids.
SELECT date_ingested, CAST(count(DISTINCT (page_id, pos)) AS BIGINT) AS cards,
       CAST(count(DISTINCT sku) FILTER (WHERE sku NOT IN ('N/A', '')) AS BIGINT) AS skus
FROM bronze_listings GROUP BY date_ingested
