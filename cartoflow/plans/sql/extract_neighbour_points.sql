-- prelude: extracts
, winner AS (
  SELECT r.rid, arg_max(n.country, r.region_id) AS actual_country
  FROM region_in r JOIN region_names n USING (region_id) GROUP BY r.rid
)
SELECT p.extract, p.id, p.latitude, p.longitude, w.actual_country
FROM pts p LEFT JOIN winner w USING (rid)
WHERE NOT EXISTS (
  SELECT 1 FROM region_in r JOIN region_names n USING (region_id)
  WHERE r.rid = p.rid AND n.country = p.extract)
