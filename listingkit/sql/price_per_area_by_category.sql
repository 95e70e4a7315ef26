-- Mean and lower-median price per square metre of building and land per category.
WITH v AS (
  SELECT category,
    CASE WHEN price > 0 AND NOT isnan(price) AND NOT isinf(price) AND building_sizes > 0 AND NOT isnan(building_sizes) AND NOT isinf(building_sizes) THEN price / building_sizes END AS bldg,
    CASE WHEN price > 0 AND NOT isnan(price) AND NOT isinf(price) AND land_sizes > 0 AND NOT isnan(land_sizes) AND NOT isinf(land_sizes) THEN price / land_sizes END AS land
  FROM silver_listings
), b AS (
  SELECT category, bldg, count(*) OVER (PARTITION BY category ORDER BY bldg RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY category) AS n FROM v WHERE bldg IS NOT NULL
), l AS (
  SELECT category, land, count(*) OVER (PARTITION BY category ORDER BY land RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY category) AS n FROM v WHERE land IS NOT NULL
), mb AS (SELECT category, min(bldg) FILTER (WHERE le >= ceil(n * 0.5)) AS m FROM b GROUP BY category),
ml AS (SELECT category, min(land) FILTER (WHERE le >= ceil(n * 0.5)) AS m FROM l GROUP BY category),
a AS (
  SELECT category, CAST(count(bldg) AS BIGINT) AS bldg_listings, avg(bldg) AS avg_price_per_bldg,
         CAST(count(land) AS BIGINT) AS land_listings, avg(land) AS avg_price_per_land
  FROM v GROUP BY category
)
SELECT a.category, a.bldg_listings, a.avg_price_per_bldg, mb.m AS median_price_per_bldg,
       a.land_listings, a.avg_price_per_land, ml.m AS median_price_per_land
FROM a LEFT JOIN mb ON a.category IS NOT DISTINCT FROM mb.category
       LEFT JOIN ml ON a.category IS NOT DISTINCT FROM ml.category
