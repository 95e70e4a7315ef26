-- Listings, priced listings and mean price within each valid search centre's radius.
WITH p AS (
  SELECT point_id, latitude AS plat, longitude AS plon, coalesce(radius_km, 100.0) AS r FROM search_points
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND coalesce(radius_km, 100.0) > 0
), l AS (
  SELECT price, latitude, longitude FROM silver_listings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), d AS (
  SELECT p.point_id, l.price, 6371 * acos(greatest(-1.0, least(1.0,
      sin(radians(p.plat)) * sin(radians(l.latitude))
      + cos(radians(p.plat)) * cos(radians(l.latitude)) * cos(radians(l.longitude) - radians(p.plon))))) AS km, p.r
  FROM p CROSS JOIN l
)
SELECT p.point_id, p.r AS radius_km,
  CAST(count(d.point_id) AS BIGINT) AS listings,
  CAST(count(CASE WHEN NOT isnan(d.price) THEN d.price END) AS BIGINT) AS priced,
  avg(CASE WHEN NOT isnan(d.price) THEN d.price END) AS avg_price
FROM p LEFT JOIN d ON d.point_id = p.point_id AND d.km <= d.r
GROUP BY p.point_id, p.r
