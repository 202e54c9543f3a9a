WITH both_tables AS (
  SELECT 'osm_nodes' AS source, id, version, latitude, longitude FROM osm_nodes
  UNION ALL
  SELECT 'extract_nodes', id, version, latitude, longitude FROM extract_nodes
)
SELECT * FROM (
  SELECT source, id, version, latitude, longitude,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinate'
         WHEN NOT isfinite(latitude) OR NOT isfinite(longitude) THEN 'non_finite_coordinate'
         WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range_coordinate'
    END AS reason
  FROM both_tables)
WHERE reason IS NOT NULL
