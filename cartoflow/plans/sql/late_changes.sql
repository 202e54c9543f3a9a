WITH arrivals AS (
  SELECT id, version, min(received_at) AS arrived_at FROM node_changes GROUP BY id, version
), pairs AS (
  SELECT a.id, a.version, a.arrived_at, b.version AS newer_version, b.arrived_at AS newer_at,
         row_number() OVER (PARTITION BY a.id, a.version ORDER BY b.version DESC) AS rn
  FROM arrivals a JOIN arrivals b ON a.id = b.id AND b.arrived_at < a.arrived_at
)
SELECT id, version, arrived_at, newer_version,
       floor(epoch_us(arrived_at) / 1e6 - epoch_us(newer_at) / 1e6)::BIGINT AS lag_seconds
FROM pairs WHERE rn = 1 AND newer_version > version
