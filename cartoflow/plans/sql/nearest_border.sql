-- prelude: store
, categorized AS (
  SELECT id, latitude, longitude,
         list_filter([t.value FOR t IN tags], lambda v: v IN ('hospital', 'pharmacy', 'hotel',
           'hostel', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking'))[1] AS condition
  FROM osm_nodes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0
), outside AS (
  SELECT p.id, p.latitude, p.longitude, c.condition
  FROM pts p JOIN classified c USING (rid)
  WHERE c.condition IS NOT NULL AND NOT EXISTS (SELECT 1 FROM region_in r WHERE r.rid = p.rid)
), spots AS (
  SELECT DISTINCT latitude, longitude, cos(radians(latitude)) AS k FROM outside
), ordered AS (
  SELECT region_id, least((x1, y1), (x2, y2)) AS a, greatest((x1, y1), (x2, y2)) AS b FROM edges
), flat AS (
  SELECT DISTINCT region_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ordered
), placed AS (
  SELECT latitude, longitude, k, region_id, x1, y1, x2, y2,
         CASE WHEN x1 = x2 AND y1 = y2 THEN 0 ELSE greatest(0, least(1,
           ((longitude - x1) * k * ((x2 - x1) * k) + (latitude - y1) * (y2 - y1))
           / (((x2 - x1) * k) * ((x2 - x1) * k) + (y2 - y1) * (y2 - y1)))) END AS t
  FROM spots CROSS JOIN flat
), measured AS (
  SELECT latitude, longitude, region_id, 6371008.8 * min(sqrt(
           pow(radians(latitude - CASE WHEN t = 1 THEN y2 ELSE y1 + t * (y2 - y1) END), 2)
           + pow(radians(longitude - CASE WHEN t = 1 THEN x2 ELSE x1 + t * (x2 - x1) END) * k, 2))) AS distance_m
  FROM placed GROUP BY latitude, longitude, region_id
), nearest AS (
  SELECT * FROM measured
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_m, region_id DESC) = 1
)
SELECT o.id, o.latitude, o.longitude, o.condition, n.region_id, r.country, n.distance_m
FROM outside o LEFT JOIN nearest n USING (latitude, longitude) LEFT JOIN region_names r USING (region_id)
UNION ALL
SELECT id, latitude, longitude, condition, NULL, NULL, NULL FROM categorized
WHERE condition IS NOT NULL AND NOT (isfinite(latitude) AND isfinite(longitude))
