-- Every version of a node in the snapshot or the change feed, once, and
-- those of them that can be points, numbered.
, versions AS MATERIALIZED (
  SELECT * FROM (
    SELECT id, version, timestamp, tags, latitude, longitude, 0 AS is_change,
           NULL::TIMESTAMPTZ AS received_at, 0 AS seq, 'snapshot' AS action
    FROM osm_nodes
    UNION ALL
    SELECT id, version, timestamp, tags, latitude, longitude, 1, received_at, seq, action
    FROM node_changes)
  QUALIFY row_number() OVER (PARTITION BY id, version
    ORDER BY is_change DESC, received_at, seq) = 1
), pts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, id, version, latitude, longitude, tags
  FROM versions
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0
    AND isfinite(latitude) AND isfinite(longitude) AND action <> 'delete'
)
