-- Label occurrences across silver with the run's processing time.
SELECT subcategory, CAST(count(*) AS BIGINT) AS count, TIMESTAMP '2026-09-02 00:00:00' AS time_of_processing
FROM (SELECT unnest(subcategory) AS subcategory FROM silver_listings) GROUP BY subcategory
