-- Per category (of the first sighting) and month of first sighting: listings and lower-median days on market.
WITH rows AS (SELECT * FROM bronze_listings WHERE sku NOT IN ('N/A', '')),
first AS (
  SELECT sku, category FROM (
    SELECT sku, category, row_number() OVER (PARTITION BY sku ORDER BY date_ingested, page_id, pos) AS rk FROM rows
  ) WHERE rk = 1
), spans AS (
  SELECT sku, CAST(date_trunc('month', min(date_ingested)) AS DATE) AS month,
         CAST(date_diff('day', min(date_ingested), max(date_ingested)) + 1 AS INTEGER) AS span_days
  FROM rows GROUP BY sku
), placed AS (
  SELECT f.category, s.month, s.span_days,
         count(*) OVER (PARTITION BY f.category, s.month ORDER BY s.span_days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY f.category, s.month) AS n
  FROM spans s JOIN first f USING (sku)
)
SELECT category, month, CAST(max(n) AS BIGINT) AS listings,
       CAST(min(span_days) FILTER (WHERE le >= ceil(n * 0.5)) AS INTEGER) AS median_days
FROM placed GROUP BY category, month
