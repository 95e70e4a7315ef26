-- Distinct pages whose status is not exactly 200.
SELECT DISTINCT ON (page_id) page_id, url, status_code, fetched_at, html IS NOT NULL AS has_body
FROM listing_pages WHERE status_code IS NULL OR status_code <> 200
