-- prelude: regions
SELECT p.id, p.latitude, p.longitude, w.region_id, n.country
FROM (SELECT rid, max(region_id) AS region_id FROM region_in GROUP BY rid) w
JOIN pts p USING (rid) JOIN region_names n USING (region_id)
