-- Days on which a listing's price fell, to at least 10% below its first day price.
WITH r AS (
  SELECT sku, date_ingested, page_id, pos,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END AS v
  FROM bronze_feed WHERE sku NOT IN ('N/A', '')
), dp AS (
  SELECT sku, date_ingested, arg_min(v, (page_id, pos)) AS price FROM r
  WHERE v > 0 AND NOT isinf(v) GROUP BY sku, date_ingested
), l AS (
  SELECT sku, first_value(date_ingested) OVER w AS first_date, first_value(price) OVER w AS first_price,
    date_ingested AS drop_date, price, lag(price) OVER w AS prev_price
  FROM dp WINDOW w AS (PARTITION BY sku ORDER BY date_ingested)
)
SELECT sku, first_date, first_price, drop_date, price, (first_price - price) / first_price * 100 AS drop_pct
FROM l WHERE price < prev_price AND 100 * price <= 90 * first_price
