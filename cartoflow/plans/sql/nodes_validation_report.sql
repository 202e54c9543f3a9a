WITH flags AS (
  SELECT id, version,
    (latitude IS NULL)::INT AS null_latitude,
    (longitude IS NULL)::INT AS null_longitude,
    (tags IS NULL)::INT AS null_tags,
    (tags IS NOT NULL AND len(tags) = 0)::INT AS empty_tags,
    coalesce((latitude IS NOT NULL AND NOT isfinite(latitude))
      OR (longitude IS NOT NULL AND NOT isfinite(longitude)), false)::INT AS non_finite_coordinate,
    coalesce(isfinite(latitude) AND isfinite(longitude)
      AND (abs(latitude) > 90 OR abs(longitude) > 180), false)::INT AS out_of_range_coordinate,
    coalesce(len(list_filter(tags, lambda t: t.value IS NULL)) > 0, false)::INT AS null_tag_value
  FROM osm_nodes
), per_version AS (
  SELECT id, version, count(*) AS copies,
         max(version) OVER (PARTITION BY id) AS top
  FROM osm_nodes GROUP BY id, version
)
SELECT defect, n_rows::BIGINT AS n_rows FROM (
  SELECT 'null_latitude' AS defect, sum(null_latitude) AS n_rows FROM flags
  UNION ALL SELECT 'null_longitude', sum(null_longitude) FROM flags
  UNION ALL SELECT 'null_tags', sum(null_tags) FROM flags
  UNION ALL SELECT 'empty_tags', sum(empty_tags) FROM flags
  UNION ALL SELECT 'non_finite_coordinate', sum(non_finite_coordinate) FROM flags
  UNION ALL SELECT 'out_of_range_coordinate', sum(out_of_range_coordinate) FROM flags
  UNION ALL SELECT 'null_tag_value', sum(null_tag_value) FROM flags
  UNION ALL SELECT 'duplicate_row', sum(copies - 1) FROM per_version
  UNION ALL SELECT 'stale_version', coalesce(sum(CASE WHEN version < top THEN copies ELSE 0 END), 0)
            FROM per_version)
