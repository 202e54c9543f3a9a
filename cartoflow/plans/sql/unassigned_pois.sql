-- prelude: store
, categorized AS (
  SELECT id, latitude, longitude,
         list_filter([t.value FOR t IN tags], lambda v: v IN ('hospital', 'pharmacy', 'hotel',
           'hostel', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking'))[1] AS condition
  FROM osm_nodes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0
)
SELECT p.id, p.latitude, p.longitude, c.condition
FROM pts p JOIN classified c USING (rid)
WHERE c.condition IS NOT NULL AND NOT EXISTS (SELECT 1 FROM region_in r WHERE r.rid = p.rid)
UNION ALL
SELECT id, latitude, longitude, condition FROM categorized
WHERE condition IS NOT NULL AND NOT (isfinite(latitude) AND isfinite(longitude))
