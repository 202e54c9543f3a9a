-- prelude: regions
, boxes AS (
  SELECT region_id, part, ring, list_min([q[1] FOR q IN v]) AS xmin,
         list_max([q[1] FOR q IN v]) AS xmax, list_min([q[2] FOR q IN v]) AS ymin,
         list_max([q[2] FOR q IN v]) AS ymax
  FROM closed
), cand AS (
  SELECT p.rid, p.latitude AS py, p.longitude AS px, b.region_id, b.part, b.ring
  FROM pts p JOIN boxes b
    ON p.longitude BETWEEN b.xmin AND b.xmax AND p.latitude BETWEEN b.ymin AND b.ymax
), turns AS (
  SELECT c.rid, c.region_id, c.part, c.ring,
         atan2(e.y2 - c.py, e.x2 - c.px) - atan2(e.y1 - c.py, e.x1 - c.px) AS d
  FROM cand c JOIN edges e ON e.region_id = c.region_id AND e.part = c.part AND e.ring = c.ring
), sums AS (
  SELECT rid, region_id, part, ring,
         sum(CASE WHEN d > pi() THEN d - 2 * pi() WHEN d < -pi() THEN d + 2 * pi() ELSE d END) AS s
  FROM turns GROUP BY ALL
), m_ring AS (
  SELECT rid, region_id, part, ring FROM sums WHERE abs(s) >= pi()
), m_part AS (
  SELECT s.rid, s.region_id, s.part FROM m_ring s
  WHERE s.ring = 1 AND NOT EXISTS (
    SELECT 1 FROM m_ring h
    WHERE h.rid = s.rid AND h.region_id = s.region_id AND h.part = s.part AND h.ring > 1)
)
SELECT p.id, p.latitude, p.longitude, r.region_id, n.country
FROM (SELECT DISTINCT rid, region_id FROM m_part) r JOIN pts p USING (rid)
JOIN region_names n USING (region_id)
