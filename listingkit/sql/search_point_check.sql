-- Validation of search centres and radii.
WITH c AS (
  SELECT point_id, latitude, longitude, coalesce(radius_km, 100.0) AS radius_km,
    CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing_centre'
         WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'centre_out_of_range'
         WHEN NOT (coalesce(radius_km, 100.0) > 0) OR isnan(coalesce(radius_km, 100.0)) THEN 'bad_radius' END AS reason
  FROM search_points
)
SELECT point_id, latitude, longitude, radius_km, reason IS NULL AS valid, reason FROM c
