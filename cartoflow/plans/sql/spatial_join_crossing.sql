-- prelude: regions
SELECT p.id, p.latitude, p.longitude, r.region_id, n.country
FROM region_in r JOIN pts p USING (rid) JOIN region_names n USING (region_id)
