-- One bronze row per (date_ingested, page_id, pos).
SELECT DISTINCT ON (date_ingested, page_id, pos) * FROM bronze_listings
