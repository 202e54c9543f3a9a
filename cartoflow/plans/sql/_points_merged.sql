-- Valid rows of the node table merged with the change feed, numbered.
, merged_candidates AS (
  SELECT id, version, tags, latitude, longitude, 0 AS is_change,
         NULL::TIMESTAMPTZ AS received_at, 'snapshot' AS action
  FROM osm_nodes
  UNION ALL
  SELECT id, version, tags, latitude, longitude, 1, received_at, action FROM node_changes
), merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY version DESC, is_change DESC, received_at ASC NULLS LAST) AS rn
    FROM merged_candidates)
  WHERE rn = 1 AND action <> 'delete'
), pts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, id, latitude, longitude, tags
  FROM merged
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0
    AND isfinite(latitude) AND isfinite(longitude)
)
