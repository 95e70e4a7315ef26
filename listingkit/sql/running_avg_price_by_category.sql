-- Running mean counted price within each category by (date_ingested, index).
SELECT "index", category, date_ingested, price,
  avg(CASE WHEN NOT isnan(price) THEN price END) OVER w AS run_avg_price,
  CAST(count(CASE WHEN NOT isnan(price) THEN price END) OVER w AS BIGINT) AS run_count
FROM silver_listings
WINDOW w AS (PARTITION BY category ORDER BY date_ingested, "index" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
