-- prelude: regions
, boxes AS (
  SELECT region_id, part, ring, v, list_min([q[1] FOR q IN v]) AS xmin,
         list_max([q[1] FOR q IN v]) AS xmax, list_min([q[2] FOR q IN v]) AS ymin,
         list_max([q[2] FOR q IN v]) AS ymax
  FROM closed
), cand AS (
  SELECT p.rid, p.longitude AS px, p.latitude AS py, b.xmax + 1 AS tx, b.ymax + 1 AS ty,
         b.region_id, b.part, b.ring,
         list_contains([q[1] = p.longitude AND q[2] = p.latitude FOR q IN b.v], true) AS on_vertex
  FROM pts p JOIN boxes b
    ON p.longitude BETWEEN b.xmin AND b.xmax AND p.latitude BETWEEN b.ymin AND b.ymax
), orient AS (
  SELECT c.rid, c.region_id, c.part, c.ring, c.px, c.py, c.tx, c.ty,
         e.x1, e.y1, e.x2, e.y2,
         sign((e.y2 - e.y1) * (c.px - e.x2) - (e.x2 - e.x1) * (c.py - e.y2)) AS o1,
         sign((e.y2 - e.y1) * (c.tx - e.x2) - (e.x2 - e.x1) * (c.ty - e.y2)) AS o2,
         sign((c.ty - c.py) * (e.x1 - c.tx) - (c.tx - c.px) * (e.y1 - c.ty)) AS o3,
         sign((c.ty - c.py) * (e.x2 - c.tx) - (c.tx - c.px) * (e.y2 - c.ty)) AS o4
  FROM cand c JOIN edges e ON e.region_id = c.region_id AND e.part = c.part AND e.ring = c.ring
), meets AS (
  SELECT rid, region_id, part, ring, count(*) AS n FROM orient
  WHERE (o1 <> o2 AND o3 <> o4)
     OR (o1 = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                AND py BETWEEN least(y1, y2) AND greatest(y1, y2))
     OR (o2 = 0 AND tx BETWEEN least(x1, x2) AND greatest(x1, x2)
                AND ty BETWEEN least(y1, y2) AND greatest(y1, y2))
     OR (o3 = 0 AND x1 BETWEEN least(px, tx) AND greatest(px, tx)
                AND y1 BETWEEN least(py, ty) AND greatest(py, ty))
     OR (o4 = 0 AND x2 BETWEEN least(px, tx) AND greatest(px, tx)
                AND y2 BETWEEN least(py, ty) AND greatest(py, ty))
  GROUP BY ALL
), m_ring AS (
  SELECT c.rid, c.region_id, c.part, c.ring FROM cand c
  LEFT JOIN meets m USING (rid, region_id, part, ring)
  WHERE c.on_vertex OR coalesce(m.n, 0) % 2 = 1
), m_part AS (
  SELECT s.rid, s.region_id, s.part FROM m_ring s
  WHERE s.ring = 1 AND NOT EXISTS (
    SELECT 1 FROM m_ring h
    WHERE h.rid = s.rid AND h.region_id = s.region_id AND h.part = s.part AND h.ring > 1)
)
SELECT p.id, p.latitude, p.longitude, r.region_id, n.country
FROM (SELECT DISTINCT rid, region_id FROM m_part) r JOIN pts p USING (rid)
JOIN region_names n USING (region_id)
