-- Listings beyond 3 IQR of their category's lower quartiles.
WITH p AS (
  SELECT "index", sku, category, price,
         count(*) OVER (PARTITION BY category ORDER BY price RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY category) AS n
  FROM silver_listings WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
), q AS (
  SELECT category, min(price) FILTER (WHERE le >= ceil(n * 0.25)) AS q1, min(price) FILTER (WHERE le >= ceil(n * 0.75)) AS q3
  FROM p GROUP BY category
)
SELECT p."index", p.sku, p.category, p.price, q.q1, q.q3,
       CASE WHEN p.price < q.q1 - 3 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM p JOIN q ON p.category IS NOT DISTINCT FROM q.category
WHERE p.price < q.q1 - 3 * (q.q3 - q.q1) OR p.price > q.q3 + 3 * (q.q3 - q.q1)
