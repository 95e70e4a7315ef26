-- Silver listings whose SKU was last seen in bronze 30 or more days before its last day.
WITH seen AS (
  SELECT sku, max(date_ingested) AS last_seen FROM bronze_listings WHERE sku NOT IN ('N/A', '') GROUP BY sku
), last AS (SELECT max(date_ingested) AS d FROM bronze_listings)
SELECT s.sku, s."index", s.category, s.price, seen.last_seen,
       CAST(date_diff('day', seen.last_seen, (SELECT d FROM last)) AS INTEGER) AS days_since_seen
FROM silver_listings s LEFT JOIN seen ON s.sku = seen.sku
WHERE s.sku NOT IN ('N/A', '')
  AND (seen.last_seen IS NULL OR date_diff('day', seen.last_seen, (SELECT d FROM last)) >= 30)
