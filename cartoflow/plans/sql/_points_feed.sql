-- Before ('old': latest snapshot row) and after ('new': merged with the
-- change feed) states of every node the feed touches, numbered.
, touched AS (
  SELECT DISTINCT id FROM node_changes
), latest AS (
  SELECT * FROM (
    SELECT id, latitude, longitude, tags,
           row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn
    FROM osm_nodes WHERE id IN (SELECT id FROM touched))
  WHERE rn = 1
), feed_candidates AS (
  SELECT id, version, tags, latitude, longitude, 0 AS is_change,
         NULL::TIMESTAMPTZ AS received_at, 'snapshot' AS action
  FROM osm_nodes WHERE id IN (SELECT id FROM touched)
  UNION ALL
  SELECT id, version, tags, latitude, longitude, 1, received_at, action FROM node_changes
), feed_merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY version DESC, is_change DESC, received_at ASC NULLS LAST) AS rn
    FROM feed_candidates)
  WHERE rn = 1 AND action <> 'delete'
), pts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, side, id, latitude, longitude, tags FROM (
    SELECT 'old' AS side, id, latitude, longitude, tags FROM latest
    UNION ALL
    SELECT 'new', id, latitude, longitude, tags FROM feed_merged)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0
    AND isfinite(latitude) AND isfinite(longitude)
)
