-- Mean price of listings within 100 km of (15.85, 123.40), law of cosines, clamped.
WITH d AS (
  SELECT price,
         6371 * acos(greatest(-1.0, least(1.0,
           sin(radians(15.85)) * sin(radians(latitude))
           + cos(radians(15.85)) * cos(radians(latitude)) * cos(radians(longitude) - radians(123.40))))) AS km
  FROM silver_listings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT avg(price) AS AveragePrice FROM d WHERE km <= 100
