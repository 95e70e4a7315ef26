-- Twenty subdivisions with the highest mean counted price among those with five or more.
WITH s AS (
  SELECT subdivision_names, CAST(count(*) AS BIGINT) AS listings, avg(price) AS avg_price
  FROM silver_listings WHERE price IS NOT NULL AND NOT isnan(price)
  GROUP BY subdivision_names HAVING count(*) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, subdivision_names) AS INTEGER) AS rank,
       subdivision_names, listings, avg_price
FROM s ORDER BY avg_price DESC, subdivision_names LIMIT 20
