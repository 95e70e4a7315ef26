-- Listings and lower median counted price per (category, bedrooms).
WITH p AS (
  SELECT category, bedrooms, price,
         count(*) OVER (PARTITION BY category, bedrooms ORDER BY price RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY category, bedrooms) AS n
  FROM silver_listings WHERE price IS NOT NULL AND NOT isnan(price)
), med AS (
  SELECT category, bedrooms, min(price) FILTER (WHERE le >= ceil(n * 0.5)) AS median_price FROM p GROUP BY ALL
), c AS (
  SELECT category, bedrooms, CAST(count(*) AS BIGINT) AS listings FROM silver_listings GROUP BY ALL
)
SELECT c.category, c.bedrooms, c.listings, med.median_price
FROM c LEFT JOIN med ON c.category IS NOT DISTINCT FROM med.category AND c.bedrooms IS NOT DISTINCT FROM med.bedrooms
