-- Share of listings marked as new developments per category.
SELECT category, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE lower(regexp_replace(new_development, '^\s+|\s+$', '', 'g')) = 'true') AS BIGINT) AS new_listings,
       count(*) FILTER (WHERE lower(regexp_replace(new_development, '^\s+|\s+$', '', 'g')) = 'true') / count(*) AS share
FROM silver_listings GROUP BY category
