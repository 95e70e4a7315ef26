-- The latest day's new listings within each valid search centre's radius.
WITH p AS (
  SELECT point_id, label, latitude AS plat, longitude AS plon, coalesce(radius_km, 100.0) AS r FROM search_points
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND coalesce(radius_km, 100.0) > 0
), l AS (
  SELECT * FROM silver_listings
  WHERE date_ingested = (SELECT max(date_ingested) FROM silver_listings)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), d AS (
  SELECT p.point_id, p.label, l."index", l.sku, l.price, 6371 * acos(greatest(-1.0, least(1.0,
      sin(radians(p.plat)) * sin(radians(l.latitude))
      + cos(radians(p.plat)) * cos(radians(l.latitude)) * cos(radians(l.longitude) - radians(p.plon))))) AS distance_km, p.r
  FROM p CROSS JOIN l
)
SELECT point_id, label, "index", sku, price, distance_km FROM d WHERE distance_km <= r
