-- Building price per square metre across subdivisions.
WITH v AS (
  SELECT subdivision_names, price / building_sizes AS v FROM silver_listings
  WHERE price > 0 AND NOT isnan(price) AND NOT isinf(price) AND building_sizes > 0 AND NOT isnan(building_sizes) AND NOT isinf(building_sizes)
)
SELECT subdivision_names, CAST(count(*) AS BIGINT) AS listings, avg(v) AS avg_price_per_sqm,
       min(v) AS min_price_per_sqm, max(v) AS max_price_per_sqm
FROM v GROUP BY subdivision_names
