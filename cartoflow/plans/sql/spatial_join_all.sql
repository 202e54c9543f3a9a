-- prelude: regions
, classified AS (
  SELECT rid, list_filter([t.value FOR t IN tags], lambda v: v IN ('hospital', 'pharmacy',
    'hotel', 'hostel', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking'))[1]
    AS condition
  FROM pts
)
SELECT p.id, p.latitude, p.longitude, c.condition, r.region_id, n.country
FROM region_in r JOIN pts p USING (rid) JOIN classified c USING (rid)
JOIN region_names n USING (region_id)
WHERE c.condition IS NOT NULL
