-- Count and counted-price statistics per category.
SELECT category, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(price) FILTER (WHERE NOT isnan(price)) AS BIGINT) AS priced,
       min(price) FILTER (WHERE NOT isnan(price)) AS min_price,
       max(price) FILTER (WHERE NOT isnan(price)) AS max_price,
       avg(price) FILTER (WHERE NOT isnan(price)) AS avg_price,
       stddev_samp(price) FILTER (WHERE NOT isnan(price)) AS stddev_price
FROM silver_listings GROUP BY category
