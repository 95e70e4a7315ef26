-- Label occurrences within each category.
SELECT category, subcategory, CAST(count(*) AS BIGINT) AS count
FROM (SELECT category, unnest(subcategory) AS subcategory FROM silver_listings)
GROUP BY category, subcategory
