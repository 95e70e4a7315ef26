-- Listings holding each unordered pair of two different labels.
WITH l AS (
  SELECT DISTINCT "index", lab FROM (SELECT "index", unnest(subcategory) AS lab FROM silver_listings) WHERE lab IS NOT NULL
)
SELECT a.lab AS label_a, b.lab AS label_b, CAST(count(*) AS BIGINT) AS listings
FROM l a JOIN l b ON a."index" = b."index" AND a.lab < b.lab
GROUP BY 1, 2
