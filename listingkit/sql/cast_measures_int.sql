-- Truncating integer parse of price and sizes for every distinct card.
WITH cards AS (
  SELECT DISTINCT ON (date_ingested, page_id, pos) date_ingested, page_id, pos, price, building_size, land_size
  FROM bronze_listings
)
SELECT date_ingested, page_id, pos,
  CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(price, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(price, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS price,
  CASE WHEN regexp_full_match(building_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(building_size, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(building_size, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS building_sizes,
  CASE WHEN regexp_full_match(land_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(land_size, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(land_size, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS land_sizes
FROM cards
