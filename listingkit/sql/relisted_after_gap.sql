-- Absences of more than 14 days between consecutive sightings of a SKU.
WITH s AS (SELECT DISTINCT sku, date_ingested FROM bronze_listings WHERE sku NOT IN ('N/A', '')),
g AS (SELECT sku, date_ingested AS gone_after, lead(date_ingested) OVER (PARTITION BY sku ORDER BY date_ingested) AS back_on FROM s)
SELECT sku, gone_after, back_on, CAST(date_diff('day', gone_after, back_on) AS INTEGER) AS gap_days
FROM g WHERE date_diff('day', gone_after, back_on) > 14
