-- Silver listings per category with the run's processing time.
SELECT category, CAST(count(*) AS BIGINT) AS count, TIMESTAMP '2026-09-02 00:00:00' AS time_of_processing
FROM silver_listings GROUP BY category
