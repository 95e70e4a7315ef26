-- Silver with running means of price and land size and prices per unit area.
SELECT price, category, subcategory, year_built, furnished, bedrooms, bathrooms, building_sizes, land_sizes,
  subdivision_names, sku, geo_point, new_development, date_ingested, "index",
  TIMESTAMP '2026-09-02 00:00:00' AS time_of_processing, latitude, longitude,
  avg(price) OVER w AS run_avg_price,
  avg(land_sizes) OVER w AS run_avg_land_size,
  price / nullif(land_sizes, 0) AS price_per_land_size,
  price / nullif(building_sizes, 0) AS price_per_bldg_size
FROM silver_listings
WINDOW w AS (ORDER BY date_ingested, "index" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
