-- Rows and distinct SKU texts per geo-point problem class.
WITH c AS (
  SELECT sku, CASE
    WHEN geo_point IS NULL THEN 'missing'
    WHEN len(geo_point) < 2 THEN 'short'
    WHEN len(geo_point) > 2 THEN 'long'
    WHEN geo_point[1] IS NULL OR geo_point[2] IS NULL OR isnan(geo_point[1]) OR isnan(geo_point[2])
         OR isinf(geo_point[1]) OR isinf(geo_point[2]) THEN 'non_finite'
    WHEN geo_point[1] = 0 AND geo_point[2] = 0 THEN 'zero'
    WHEN geo_point[1] NOT BETWEEN -90 AND 90 OR geo_point[2] NOT BETWEEN -180 AND 180 THEN 'out_of_range'
    ELSE 'ok' END AS geo_class
  FROM bronze_listings
)
SELECT geo_class, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT sku) AS BIGINT) AS distinct_skus FROM c GROUP BY 1
