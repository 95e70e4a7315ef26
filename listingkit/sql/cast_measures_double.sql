-- Lenient number parse of price and sizes for every distinct card.
WITH cards AS (
  SELECT DISTINCT ON (date_ingested, page_id, pos) date_ingested, page_id, pos, price, building_size, land_size
  FROM bronze_listings
)
SELECT date_ingested, page_id, pos,
  CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
       WHEN regexp_full_match(price, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(building_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(building_size, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
       WHEN regexp_full_match(building_size, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) END AS building_sizes,
  CASE WHEN regexp_full_match(land_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(land_size, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
       WHEN regexp_full_match(land_size, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) END AS land_sizes
FROM cards
