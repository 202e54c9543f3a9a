SELECT id, version, timestamp, changeset, uid, user_sid, tags, latitude, longitude
FROM osm_nodes
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0
