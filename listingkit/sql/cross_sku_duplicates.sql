-- Groups of listings with equal coordinates and sizes under two or more SKUs.
SELECT latitude, longitude, building_sizes, land_sizes, list(sku ORDER BY sku) AS skus, CAST(count(*) AS BIGINT) AS listings
FROM silver_listings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY latitude, longitude, building_sizes, land_sizes
HAVING count(DISTINCT sku) >= 2
