-- Stored pages projected to the declared page columns.
SELECT page_id, url, status_code, html FROM listing_pages
