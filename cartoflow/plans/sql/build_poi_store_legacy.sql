-- prelude: legacy store
, legacy_store AS (
  SELECT p.latitude, p.longitude, n.country, c.condition
  FROM (SELECT rid, max(region_id) AS region_id FROM legacy_in GROUP BY rid) w
  JOIN classified c USING (rid) JOIN pts p USING (rid) JOIN region_names n USING (region_id)
  WHERE c.condition IS NOT NULL
)
SELECT latitude, longitude, country, condition FROM legacy_store
