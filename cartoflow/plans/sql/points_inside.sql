-- prelude: extracts
SELECT p.id, p.latitude, p.longitude FROM pts p
WHERE p.extract = 'slovenia' AND EXISTS (
  SELECT 1 FROM region_in r JOIN region_names n USING (region_id)
  WHERE r.rid = p.rid AND n.country = 'slovenia')
