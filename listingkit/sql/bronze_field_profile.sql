-- Missing, empty, blank, padded, NULL and distinct counts per raw text column.
WITH l AS (
  SELECT c.column_name, c.value
  FROM bronze_listings, LATERAL (VALUES ('price', price), ('category', category), ('year_built', year_built), ('furnished', furnished), ('bedrooms', bedrooms), ('bathrooms', bathrooms), ('building_size', building_size), ('land_size', land_size), ('subdivision_name', subdivision_name), ('sku', sku), ('new_development', new_development)) c(column_name, value)
)
SELECT column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE value = 'N/A') AS BIGINT) AS na_rows,
  CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empty_rows,
  CAST(count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '\s+')) AS BIGINT) AS blank_rows,
  CAST(count(*) FILTER (WHERE regexp_matches(value, '^\s|\s$') AND NOT (value <> '' AND regexp_full_match(value, '\s+'))) AS BIGINT) AS padded_rows,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_rows,
  CAST(count(DISTINCT value) AS BIGINT) AS distinct_values
FROM l GROUP BY column_name
