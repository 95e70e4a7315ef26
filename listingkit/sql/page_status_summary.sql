-- Distinct pages per fetch day and status, with bodies and the day's share.
WITH p AS (SELECT DISTINCT ON (page_id) page_id, CAST(fetched_at AS DATE) AS fetch_date, status_code, html IS NOT NULL AS has_body FROM listing_pages)
SELECT fetch_date, status_code, CAST(count(*) AS BIGINT) AS pages, CAST(count(*) FILTER (WHERE has_body) AS BIGINT) AS with_body,
       count(*) / sum(count(*)) OVER (PARTITION BY fetch_date) AS share
FROM p GROUP BY 1, 2
