-- Elements 0 and 1 of each distinct card's geo point.
SELECT DISTINCT ON (date_ingested, page_id, pos) date_ingested, page_id, pos,
       CASE WHEN len(geo_point) >= 1 THEN geo_point[1] END AS latitude,
       CASE WHEN len(geo_point) >= 2 THEN geo_point[2] END AS longitude
FROM bronze_listings
