-- Per day: SKUs seen, SKUs seen for the first time, rows without an id.
WITH s AS (SELECT DISTINCT sku, date_ingested FROM bronze_listings WHERE sku NOT IN ('N/A', '')),
f AS (SELECT sku, min(date_ingested) AS d FROM s GROUP BY sku),
days AS (SELECT date_ingested, CAST(count(*) FILTER (WHERE sku IN ('N/A', '')) AS BIGINT) AS no_sku_rows FROM bronze_listings GROUP BY 1)
SELECT days.date_ingested,
  CAST(coalesce((SELECT count(*) FROM s WHERE s.date_ingested = days.date_ingested), 0) AS BIGINT) AS seen_skus,
  CAST(coalesce((SELECT count(*) FROM f WHERE f.d = days.date_ingested), 0) AS BIGINT) AS new_skus,
  days.no_sku_rows
FROM days
