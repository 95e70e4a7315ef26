-- (sku, day) pairs shown with more than one distinct price text.
SELECT sku, date_ingested, list(DISTINCT price ORDER BY price) AS prices, CAST(count(*) AS BIGINT) AS rows
FROM bronze_listings WHERE sku NOT IN ('N/A', '')
GROUP BY sku, date_ingested HAVING count(DISTINCT price) > 1
