-- Listings per (category, furnished) and the share of their category.
SELECT category, furnished, CAST(count(*) AS BIGINT) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM silver_listings GROUP BY category, furnished
