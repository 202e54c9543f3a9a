-- prelude: legacy store
, by_default AS (
  SELECT w.rid, n.country FROM (SELECT rid, max(region_id) AS region_id FROM region_in GROUP BY rid) w
  JOIN region_names n USING (region_id)
), by_legacy AS (
  SELECT w.rid, n.country FROM (SELECT rid, max(region_id) AS region_id FROM legacy_in GROUP BY rid) w
  JOIN region_names n USING (region_id)
)
SELECT p.id, p.latitude, p.longitude, c.condition, d.country AS country_default,
       l.country AS country_legacy
FROM pts p JOIN classified c USING (rid)
LEFT JOIN by_default d USING (rid) LEFT JOIN by_legacy l USING (rid)
WHERE c.condition IS NOT NULL AND d.country IS DISTINCT FROM l.country
