-- New listings per Monday-starting week and tenth-of-a-degree cell of their first sighting.
WITH first AS (
  SELECT * FROM (
    SELECT sku, date_ingested, geo_point,
           row_number() OVER (PARTITION BY sku ORDER BY date_ingested, page_id, pos) AS rk
    FROM bronze_listings WHERE sku NOT IN ('N/A', '')
  ) WHERE rk = 1
), placed AS (
  SELECT CAST(date_trunc('week', date_ingested) AS DATE) AS week_start,
         CASE WHEN len(geo_point) = 2 AND geo_point[1] BETWEEN -90 AND 90 AND geo_point[2] BETWEEN -180 AND 180
              THEN CAST(floor(geo_point[1] * 10) AS BIGINT) END AS lat_cell,
         CASE WHEN len(geo_point) = 2 AND geo_point[1] BETWEEN -90 AND 90 AND geo_point[2] BETWEEN -180 AND 180
              THEN CAST(floor(geo_point[2] * 10) AS BIGINT) END AS lon_cell
  FROM first
)
SELECT week_start, lat_cell, lon_cell, CAST(count(*) AS BIGINT) AS new_listings FROM placed GROUP BY 1, 2, 3
