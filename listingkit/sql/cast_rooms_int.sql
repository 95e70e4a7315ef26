-- Truncating integer parse of bedrooms and bathrooms for every distinct card.
WITH cards AS (
  SELECT DISTINCT ON (date_ingested, page_id, pos) date_ingested, page_id, pos, bedrooms, bathrooms
  FROM bronze_listings
)
SELECT date_ingested, page_id, pos,
  CASE WHEN regexp_full_match(bedrooms, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(bedrooms, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(bedrooms, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS bedrooms,
  CASE WHEN regexp_full_match(bathrooms, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
       THEN TRY_CAST(regexp_extract(bathrooms, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(bathrooms, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS bathrooms
FROM cards
