-- One row per label of every silver listing.
SELECT "index", category, unnest(subcategory) AS subcategory FROM silver_listings
