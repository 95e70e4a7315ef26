-- Bronze rows numbered 0..n-1 by (date_ingested, page_id, pos).
SELECT CAST(row_number() OVER (ORDER BY date_ingested, page_id, pos) - 1 AS BIGINT) AS "index",
       date_ingested, page_id, pos, sku, price
FROM bronze_listings
