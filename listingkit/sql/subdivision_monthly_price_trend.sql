-- Per subdivision and month: qualifying listings and lower-median building price per square metre.
WITH v AS (
  SELECT subdivision_names, CAST(date_trunc('month', date_ingested) AS DATE) AS month, price / building_sizes AS v
  FROM silver_listings
  WHERE price > 0 AND NOT isnan(price) AND NOT isinf(price) AND building_sizes > 0 AND NOT isnan(building_sizes) AND NOT isinf(building_sizes)
), r AS (
  SELECT subdivision_names, month, v,
         count(*) OVER (PARTITION BY subdivision_names, month ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY subdivision_names, month) AS n
  FROM v
)
SELECT subdivision_names, month, CAST(max(n) AS BIGINT) AS listings, min(v) FILTER (WHERE le >= ceil(n * 0.5)) AS median_price_per_sqm
FROM r GROUP BY subdivision_names, month
