SELECT id, version, timestamp, changeset, uid, user_sid, tags, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
WHERE rn = 1
