-- prelude: feed store
, state AS (
  SELECT p.side, p.id, n.country, c.condition, p.latitude, p.longitude
  FROM winners w JOIN classified c USING (rid) JOIN pts p USING (rid)
  JOIN region_names n USING (region_id)
  WHERE c.condition IS NOT NULL
), diff AS (
  SELECT coalesce(o.id, nw.id) AS id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN nw.id IS NULL THEN 'removed'
         WHEN o.condition <> nw.condition THEN 'recategorized'
         WHEN o.country <> nw.country THEN 'reassigned'
         WHEN o.latitude <> nw.latitude OR o.longitude <> nw.longitude THEN 'moved' END AS change,
    o.country AS old_country, o.condition AS old_condition, nw.country AS new_country,
    nw.condition AS new_condition, nw.latitude AS new_latitude, nw.longitude AS new_longitude
  FROM (SELECT * FROM state WHERE side = 'old') o
  FULL OUTER JOIN (SELECT * FROM state WHERE side = 'new') nw ON o.id = nw.id
)
SELECT * FROM diff WHERE change IS NOT NULL
