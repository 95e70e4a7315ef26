-- Seven-day rolling counts and mean counted price of silver listings, every day.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM (SELECT min(date_ingested) lo, max(date_ingested) hi FROM silver_listings),
       generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT days.day, CAST(count(s.sku) AS BIGINT) AS listings,
       CAST(count(CASE WHEN NOT isnan(s.price) THEN s.price END) AS BIGINT) AS priced,
       avg(CASE WHEN NOT isnan(s.price) THEN s.price END) AS avg_price
FROM days LEFT JOIN silver_listings s ON s.date_ingested BETWEEN days.day - INTERVAL 6 DAY AND days.day
GROUP BY days.day
