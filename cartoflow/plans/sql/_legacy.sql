-- Legacy polygons (rings joined end to end for a Polygon, each ring its own
-- polygon for a MultiPolygon) and their angle-sum containment of ``pts``.
, legacy_polys AS (
  SELECT region_id, flatten(parts[1]) AS v FROM polys WHERE len(parts) = 1 AND region_id IN (
    SELECT region_id FROM valid_json WHERE geojson->>'$.type' = 'Polygon')
  UNION ALL
  SELECT region_id, unnest(flatten(parts)) AS v FROM polys WHERE region_id IN (
    SELECT region_id FROM valid_json WHERE geojson->>'$.type' = 'MultiPolygon')
), legacy_numbered AS (
  SELECT row_number() OVER () AS poly, region_id, v,
         list_min([q[1] FOR q IN v]) AS xmin, list_max([q[1] FOR q IN v]) AS xmax,
         list_min([q[2] FOR q IN v]) AS ymin, list_max([q[2] FOR q IN v]) AS ymax
  FROM legacy_polys
), legacy_edges AS (
  SELECT poly, region_id, v[i][1] AS x1, v[i][2] AS y1,
         v[CASE WHEN i = len(v) THEN 1 ELSE i + 1 END][1] AS x2,
         v[CASE WHEN i = len(v) THEN 1 ELSE i + 1 END][2] AS y2
  FROM (SELECT poly, region_id, v, unnest(range(1, len(v) + 1)) AS i FROM legacy_numbered)
), legacy_turns AS (
  SELECT p.rid, l.poly, l.region_id,
         atan2(e.y2 - p.latitude, e.x2 - p.longitude)
           - atan2(e.y1 - p.latitude, e.x1 - p.longitude) AS d
  FROM pts p JOIN legacy_numbered l
    ON p.longitude BETWEEN l.xmin AND l.xmax AND p.latitude BETWEEN l.ymin AND l.ymax
  JOIN legacy_edges e ON e.poly = l.poly
), legacy_in AS (
  SELECT DISTINCT rid, region_id FROM (
    SELECT rid, poly, region_id,
           sum(CASE WHEN d > pi() THEN d - 2 * pi() WHEN d < -pi() THEN d + 2 * pi() ELSE d END)
             AS s
    FROM legacy_turns GROUP BY ALL)
  WHERE abs(s) >= pi()
)
