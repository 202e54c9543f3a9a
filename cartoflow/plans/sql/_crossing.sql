-- Crossing-rule containment of every numbered point.
, crossings AS (
  SELECT p.rid, e.region_id, e.part, e.ring, count(*) AS n
  FROM pts p JOIN edges e
    ON p.latitude >= least(e.y1, e.y2) AND p.latitude < greatest(e.y1, e.y2)
  WHERE p.longitude < (e.x2 - e.x1) * (p.latitude - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY ALL
), ring_in AS (
  SELECT rid, region_id, part, ring FROM crossings WHERE n % 2 = 1
), part_in AS (
  SELECT s.rid, s.region_id, s.part FROM ring_in s
  WHERE s.ring = 1 AND NOT EXISTS (
    SELECT 1 FROM ring_in h
    WHERE h.rid = s.rid AND h.region_id = s.region_id AND h.part = s.part AND h.ring > 1)
), region_in AS (
  SELECT DISTINCT rid, region_id FROM part_in
)
