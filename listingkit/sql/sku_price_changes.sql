-- Day-to-day changes of each SKU's first positive finite price of the day.
WITH r AS (
  SELECT sku, date_ingested, page_id, pos,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END AS v
  FROM bronze_listings WHERE sku NOT IN ('N/A', '')
), dp AS (
  SELECT sku, date_ingested, arg_min(v, (page_id, pos)) AS price FROM r
  WHERE v > 0 AND NOT isinf(v) AND NOT isnan(v) GROUP BY sku, date_ingested
), l AS (
  SELECT sku, date_ingested, lag(date_ingested) OVER w AS prev_date, lag(price) OVER w AS prev_price, price
  FROM dp WINDOW w AS (PARTITION BY sku ORDER BY date_ingested)
)
SELECT sku, date_ingested, prev_date, prev_price, price, (price - prev_price) / prev_price * 100 AS change_pct
FROM l WHERE prev_price IS NOT NULL AND price <> prev_price
