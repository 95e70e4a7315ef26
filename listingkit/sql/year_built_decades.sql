-- Listings and mean counted price per decade of construction.
WITH y AS (
  SELECT price,
         CASE WHEN regexp_full_match(regexp_replace(year_built, '^\s+|\s+$', '', 'g'), '[0-9]{4}')
              THEN CAST(regexp_replace(year_built, '^\s+|\s+$', '', 'g') AS INTEGER) END AS yr
  FROM silver_listings
)
SELECT CAST(yr - yr % 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(price) FILTER (WHERE NOT isnan(price)) AS BIGINT) AS priced,
       avg(price) FILTER (WHERE NOT isnan(price)) AS avg_price
FROM y GROUP BY 1
