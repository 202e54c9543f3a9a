, classified AS (
  SELECT rid, list_filter([t.value FOR t IN tags], lambda v: v IN ('hospital', 'pharmacy',
    'hotel', 'hostel', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking'))[1]
    AS condition
  FROM pts
), winners AS (
  SELECT rid, max(region_id) AS region_id FROM region_in GROUP BY rid
), store AS (
  SELECT p.latitude, p.longitude, n.country, c.condition
  FROM winners w JOIN classified c USING (rid) JOIN pts p USING (rid)
  JOIN region_names n USING (region_id)
  WHERE c.condition IS NOT NULL
)
