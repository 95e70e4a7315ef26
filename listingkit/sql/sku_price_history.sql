-- Price spells per SKU from the day prices.
WITH r AS (
  SELECT sku, date_ingested, page_id, pos,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END AS v
  FROM bronze_listings WHERE sku NOT IN ('N/A', '')
), dp AS (
  SELECT sku, date_ingested, arg_min(v, (page_id, pos)) AS price FROM r
  WHERE v > 0 AND NOT isinf(v) AND NOT isnan(v) GROUP BY sku, date_ingested
), f AS (
  SELECT *, CASE WHEN lag(price) OVER (PARTITION BY sku ORDER BY date_ingested) IS NOT DISTINCT FROM price THEN 0 ELSE 1 END AS nw FROM dp
), sp AS (
  SELECT *, sum(nw) OVER (PARTITION BY sku ORDER BY date_ingested ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM f
), g AS (
  SELECT sku, spell, min(date_ingested) AS valid_from, max(date_ingested) AS last_seen, any_value(price) AS price FROM sp GROUP BY 1, 2
)
SELECT sku, valid_from, last_seen, price,
       CAST(lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM g
