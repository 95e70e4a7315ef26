-- Per SKU: first and last day seen, distinct days, span and whether still listed.
WITH s AS (SELECT DISTINCT sku, date_ingested FROM bronze_listings WHERE sku NOT IN ('N/A', '')),
last AS (SELECT max(date_ingested) AS d FROM bronze_listings)
SELECT sku, min(date_ingested) AS first_seen, max(date_ingested) AS last_seen, CAST(count(*) AS INTEGER) AS days_seen,
  CAST(date_diff('day', min(date_ingested), max(date_ingested)) + 1 AS INTEGER) AS span_days,
  max(date_ingested) >= (SELECT d FROM last) - INTERVAL 6 DAY AS active
FROM s GROUP BY sku
