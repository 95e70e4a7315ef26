-- Distinct listings per category in the streamed silver.
WITH s AS (
WITH numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY date_ingested, page_id, pos) - 1 AS BIGINT) AS idx
  FROM bronze_listings 
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY idx) AS rk FROM numbered
)
SELECT CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
       WHEN regexp_full_match(price, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) END AS price,
  category, subcategory, year_built, furnished,
  CASE WHEN regexp_full_match(bedrooms, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(bedrooms, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(bedrooms, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS bedrooms,
  CASE WHEN regexp_full_match(bathrooms, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(bathrooms, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(bathrooms, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS bathrooms,
  CASE WHEN regexp_full_match(building_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(building_size, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
       WHEN regexp_full_match(building_size, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) END AS building_sizes,
  CASE WHEN regexp_full_match(land_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(land_size, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
       WHEN regexp_full_match(land_size, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) END AS land_sizes,
  subdivision_name AS subdivision_names, sku, geo_point, new_development, date_ingested,
  CASE WHEN len(geo_point) >= 1 THEN geo_point[1] END AS latitude,
  CASE WHEN len(geo_point) >= 2 THEN geo_point[2] END AS longitude
FROM ranked WHERE rk = 1
)
SELECT category, CAST(count(*) AS BIGINT) AS count FROM s GROUP BY category
