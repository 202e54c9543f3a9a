-- prelude: regions
, shells AS (
  SELECT region_id, part - 1 AS part, list_min([q[1] FOR q IN v]) AS xmin,
         list_max([q[1] FOR q IN v]) AS xmax, list_min([q[2] FOR q IN v]) AS ymin,
         list_max([q[2] FOR q IN v]) AS ymax
  FROM closed WHERE ring = 1
)
SELECT p.id, p.latitude, p.longitude, s.region_id, s.part::INT AS part
FROM pts p JOIN shells s
  ON p.longitude BETWEEN s.xmin AND s.xmax AND p.latitude BETWEEN s.ymin AND s.ymax
