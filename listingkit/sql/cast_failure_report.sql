-- Absent, parsed, failed and NaN counts per numeric raw field.
WITH p AS (
  SELECT price, building_size, land_size, bedrooms, bathrooms,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
         WHEN regexp_full_match(price, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(price, '\s*[+-]?(?i:inf|infinity)\s*') THEN CAST('inf' AS DOUBLE) END AS p_price,
    CASE WHEN regexp_full_match(building_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(building_size, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
         WHEN regexp_full_match(building_size, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(building_size, '\s*[+-]?(?i:inf|infinity)\s*') THEN CAST('inf' AS DOUBLE) END AS p_building_size,
    CASE WHEN regexp_full_match(land_size, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(land_size, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE)
         WHEN regexp_full_match(land_size, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_full_match(land_size, '\s*[+-]?(?i:inf|infinity)\s*') THEN CAST('inf' AS DOUBLE) END AS p_land_size,
    CASE WHEN regexp_full_match(bedrooms, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
         THEN TRY_CAST(regexp_extract(bedrooms, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(bedrooms, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_bedrooms,
    CASE WHEN regexp_full_match(bathrooms, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
         THEN TRY_CAST(regexp_extract(bathrooms, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(bathrooms, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS p_bathrooms
  FROM bronze_listings
)
SELECT 'price' AS field, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE price = 'N/A') AS BIGINT) AS absent_rows,
       CAST(count(p_price) AS BIGINT) AS parsed_rows, CAST(count(*) FILTER (WHERE price IS DISTINCT FROM 'N/A' AND p_price IS NULL) AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE isnan(p_price)) AS BIGINT) AS nan_rows FROM p
UNION ALL
SELECT 'building_size', count(*), count(*) FILTER (WHERE building_size = 'N/A'), count(p_building_size),
       count(*) FILTER (WHERE building_size IS DISTINCT FROM 'N/A' AND p_building_size IS NULL), count(*) FILTER (WHERE isnan(p_building_size)) FROM p
UNION ALL
SELECT 'land_size', count(*), count(*) FILTER (WHERE land_size = 'N/A'), count(p_land_size),
       count(*) FILTER (WHERE land_size IS DISTINCT FROM 'N/A' AND p_land_size IS NULL), count(*) FILTER (WHERE isnan(p_land_size)) FROM p
UNION ALL
SELECT 'bedrooms', count(*), count(*) FILTER (WHERE bedrooms = 'N/A'), count(p_bedrooms),
       count(*) FILTER (WHERE bedrooms IS DISTINCT FROM 'N/A' AND p_bedrooms IS NULL), 0 FROM p
UNION ALL
SELECT 'bathrooms', count(*), count(*) FILTER (WHERE bathrooms = 'N/A'), count(p_bathrooms),
       count(*) FILTER (WHERE bathrooms IS DISTINCT FROM 'N/A' AND p_bathrooms IS NULL), 0 FROM p
