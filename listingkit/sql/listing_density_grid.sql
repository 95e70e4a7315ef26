-- Listings and mean counted price per tenth-of-a-degree cell.
SELECT CAST(floor(latitude * 10) AS BIGINT) AS lat_cell, CAST(floor(longitude * 10) AS BIGINT) AS lon_cell,
       CAST(count(*) AS BIGINT) AS listings,
       CAST(count(price) FILTER (WHERE NOT isnan(price)) AS BIGINT) AS priced,
       avg(price) FILTER (WHERE NOT isnan(price)) AS avg_price
FROM silver_listings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2
