-- Every page row with a flag for status exactly 200.
SELECT page_id, url, status_code, html, coalesce(status_code = 200, false) AS ok FROM listing_pages
