-- Containment of ``pts`` by the other three rules: angle sum (a_in),
-- diagonal ray (s_in) and the 0.01 degree grid (q_in); crossing is region_in.
, m_boxes AS (
  SELECT region_id, part, ring, v, list_min([q[1] FOR q IN v]) AS xmin,
         list_max([q[1] FOR q IN v]) AS xmax, list_min([q[2] FOR q IN v]) AS ymin,
         list_max([q[2] FOR q IN v]) AS ymax
  FROM closed
), m_cand AS (
  SELECT p.rid, p.longitude AS px, p.latitude AS py, b.xmax + 1 AS tx, b.ymax + 1 AS ty,
         b.region_id, b.part, b.ring,
         list_contains([q[1] = p.longitude AND q[2] = p.latitude FOR q IN b.v], true) AS on_vertex
  FROM pts p JOIN m_boxes b
    ON p.longitude BETWEEN b.xmin AND b.xmax AND p.latitude BETWEEN b.ymin AND b.ymax
), m_pairs AS (
  SELECT c.*, e.x1, e.y1, e.x2, e.y2 FROM m_cand c
  JOIN edges e ON e.region_id = c.region_id AND e.part = c.part AND e.ring = c.ring
), a_ring AS (
  SELECT rid, region_id, part, ring FROM (
    SELECT rid, region_id, part, ring, sum(CASE WHEN d > pi() THEN d - 2 * pi()
                                               WHEN d < -pi() THEN d + 2 * pi() ELSE d END) AS s
    FROM (SELECT *, atan2(y2 - py, x2 - px) - atan2(y1 - py, x1 - px) AS d FROM m_pairs)
    GROUP BY ALL)
  WHERE abs(s) >= pi()
), s_orient AS (
  SELECT *, sign((y2 - y1) * (px - x2) - (x2 - x1) * (py - y2)) AS o1,
            sign((y2 - y1) * (tx - x2) - (x2 - x1) * (ty - y2)) AS o2,
            sign((ty - py) * (x1 - tx) - (tx - px) * (y1 - ty)) AS o3,
            sign((ty - py) * (x2 - tx) - (tx - px) * (y2 - ty)) AS o4
  FROM m_pairs
), s_meets AS (
  SELECT rid, region_id, part, ring, count(*) AS n FROM s_orient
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
), s_ring AS (
  SELECT c.rid, c.region_id, c.part, c.ring FROM m_cand c
  LEFT JOIN s_meets m USING (rid, region_id, part, ring)
  WHERE c.on_vertex OR coalesce(m.n, 0) % 2 = 1
), q_closed AS (
  SELECT region_id, part, ring,
         CASE WHEN w[1] = w[len(w)] THEN w ELSE list_append(w, w[1]) END AS w
  FROM (SELECT region_id, part, ring,
               [[floor(q[1] * 100 + 0.5), floor(q[2] * 100 + 0.5)] FOR q IN v] AS w FROM rings)
), q_edges AS (
  SELECT region_id, part, ring, w[i][1] AS x1, w[i][2] AS y1, w[i + 1][1] AS x2, w[i + 1][2] AS y2
  FROM (SELECT region_id, part, ring, w, unnest(range(1, len(w))) AS i FROM q_closed)
), q_ring AS (
  SELECT rid, region_id, part, ring FROM (
    SELECT p.rid, e.region_id, e.part, e.ring, count(*) AS n
    FROM (SELECT rid, trunc(longitude * 100) AS qx, trunc(latitude * 100) AS qy FROM pts) p
    JOIN q_edges e ON p.qy >= least(e.y1, e.y2) AND p.qy < greatest(e.y1, e.y2)
    WHERE p.qx < (e.x2 - e.x1) * (p.qy - e.y1) / (e.y2 - e.y1) + e.x1
    GROUP BY ALL)
  WHERE n % 2 = 1
), m_all_rings AS (
  SELECT 'angle_sum' AS method, * FROM a_ring
  UNION ALL SELECT 'segment_ray', * FROM s_ring
  UNION ALL SELECT 'quantized', * FROM q_ring
  UNION ALL SELECT 'crossing', * FROM ring_in
), m_in AS (
  SELECT DISTINCT s.method, s.rid, s.region_id FROM m_all_rings s
  WHERE s.ring = 1 AND NOT EXISTS (
    SELECT 1 FROM m_all_rings h
    WHERE h.method = s.method AND h.rid = s.rid AND h.region_id = s.region_id
      AND h.part = s.part AND h.ring > 1)
)
