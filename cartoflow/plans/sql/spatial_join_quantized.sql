-- prelude: regions
, qrings AS (
  SELECT region_id, part, ring,
         [[floor(q[1] * 100 + 0.5), floor(q[2] * 100 + 0.5)] FOR q IN v] AS v
  FROM rings
), qclosed AS (
  SELECT region_id, part, ring,
         CASE WHEN v[1] = v[len(v)] THEN v ELSE list_append(v, v[1]) END AS v
  FROM qrings
), qedges AS (
  SELECT region_id, part, ring, v[i][1] AS x1, v[i][2] AS y1, v[i + 1][1] AS x2, v[i + 1][2] AS y2
  FROM (SELECT region_id, part, ring, v, unnest(range(1, len(v))) AS i FROM qclosed)
), qpts AS (
  SELECT rid, trunc(longitude * 100) AS qx, trunc(latitude * 100) AS qy FROM pts
), qcross AS (
  SELECT p.rid, e.region_id, e.part, e.ring, count(*) AS n
  FROM qpts p JOIN qedges e ON p.qy >= least(e.y1, e.y2) AND p.qy < greatest(e.y1, e.y2)
  WHERE p.qx < (e.x2 - e.x1) * (p.qy - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY ALL
), m_ring AS (
  SELECT rid, region_id, part, ring FROM qcross WHERE n % 2 = 1
), m_part AS (
  SELECT s.rid, s.region_id, s.part FROM m_ring s
  WHERE s.ring = 1 AND NOT EXISTS (
    SELECT 1 FROM m_ring h
    WHERE h.rid = s.rid AND h.region_id = s.region_id AND h.part = s.part AND h.ring > 1)
)
SELECT p.id, p.latitude, p.longitude, r.region_id, n.country
FROM (SELECT DISTINCT rid, region_id FROM m_part) r JOIN pts p USING (rid)
JOIN region_names n USING (region_id)
