SELECT seq, action, id, version, timestamp, changeset, uid, user_sid, tags, latitude, longitude,
       received_at
FROM (SELECT *, row_number() OVER (PARTITION BY id, version ORDER BY received_at, seq) AS rn
      FROM node_changes)
WHERE rn = 1
