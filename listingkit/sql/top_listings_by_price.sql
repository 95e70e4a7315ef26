-- The ten highest counted prices per category.
SELECT category, CAST(rk AS INTEGER) AS rank, "index", sku, price FROM (
  SELECT category, "index", sku, price, row_number() OVER (PARTITION BY category ORDER BY price DESC, "index") AS rk
  FROM silver_listings WHERE price IS NOT NULL AND NOT isnan(price)
) WHERE rk <= 10
