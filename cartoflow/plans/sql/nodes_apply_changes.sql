WITH candidates AS (
  SELECT id, version, timestamp, changeset, uid, user_sid, tags, latitude, longitude,
         0 AS is_change, NULL::TIMESTAMPTZ AS received_at, 'snapshot' AS action
  FROM osm_nodes
  UNION ALL
  SELECT id, version, timestamp, changeset, uid, user_sid, tags, latitude, longitude,
         1, received_at, action
  FROM node_changes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY version DESC, is_change DESC, received_at ASC NULLS LAST) AS rn
  FROM candidates
)
SELECT id, version, timestamp, changeset, uid, user_sid, tags, latitude, longitude
FROM ranked WHERE rn = 1 AND action <> 'delete'
