-- Earliest bronze row per exact sku text, with its global row number.
WITH numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY date_ingested, page_id, pos) - 1 AS BIGINT) AS idx
  FROM bronze_listings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY idx) AS rk FROM numbered
)
SELECT sku, idx AS "index", date_ingested, page_id, pos, price, category FROM ranked WHERE rk = 1
