-- Listings whose latest day price is at least 10% below their first day price.
WITH r AS (
  SELECT sku, date_ingested, page_id, pos,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END AS v
  FROM bronze_listings WHERE sku NOT IN ('N/A', '')
), dp AS (
  SELECT sku, date_ingested, arg_min(v, (page_id, pos)) AS price FROM r
  WHERE v > 0 AND NOT isinf(v) AND NOT isnan(v) GROUP BY sku, date_ingested
), per AS (
  SELECT sku, min(date_ingested) AS first_priced, arg_min(price, date_ingested) AS first_price,
         max(date_ingested) AS last_priced, arg_max(price, date_ingested) AS last_price
  FROM dp GROUP BY sku
)
SELECT *, (first_price - last_price) / first_price * 100 AS drop_pct FROM per
WHERE last_priced > first_priced AND (first_price - last_price) / first_price * 100 >= 10
