-- Silver as written and read back: unchanged.
SELECT price, category, subcategory, year_built, furnished, bedrooms, bathrooms, building_sizes, land_sizes,
  subdivision_names, sku, geo_point, new_development, date_ingested, "index", time_of_processing, latitude, longitude
FROM silver_listings
