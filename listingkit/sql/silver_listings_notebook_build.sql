-- The alternative silver profile: integer measures, room text kept, no coordinates.
WITH numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY date_ingested, page_id, pos) - 1 AS BIGINT) AS idx
  FROM bronze_listings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY idx) AS rk FROM numbered
)
SELECT CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(price, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(price, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS price,
  category, subcategory, year_built, furnished, bedrooms,
  CASE WHEN regexp_full_match(building_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(building_size, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(building_size, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS building_sizes,
  CASE WHEN regexp_full_match(land_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(land_size, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(land_size, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS land_sizes,
  subdivision_name AS subdivision_names, sku, new_development, DATE '2026-09-02' AS date_ingested,
  idx AS "index", bathrooms, geo_point AS geo_points, TIMESTAMP '2026-09-02 00:00:00' AS time_of_ingestion
FROM ranked WHERE rk = 1
