-- prelude: store
, newest AS (
  SELECT id, max(version) AS version FROM osm_nodes GROUP BY id
), places AS (
  SELECT DISTINCT o.id AS city_id, o.latitude, o.longitude, n.country,
         list_filter(o.tags, lambda t: t.key = 'name')[1].value AS city
  FROM osm_nodes o JOIN newest USING (id, version)
  JOIN pts p ON p.id = o.id AND p.latitude = o.latitude AND p.longitude = o.longitude
  JOIN winners w USING (rid) JOIN region_names n USING (region_id)
  WHERE len(list_filter(o.tags, lambda t:
    t.key = 'place' AND t.value IN ('city', 'town', 'village', 'hamlet'))) > 0
), spots AS (
  SELECT DISTINCT latitude, longitude, country FROM store
), pairs AS (
  SELECT s.*, c.city_id, c.city,
    2 * 6371008.8 * asin(sqrt(least(1.0,
      pow(sin(radians(c.latitude - s.latitude) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(c.latitude))
        * pow(sin(radians(c.longitude - s.longitude) / 2), 2)))) AS distance_m
  FROM spots s JOIN places c USING (country)
), nearest AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY country, latitude, longitude ORDER BY distance_m, city_id) = 1
)
SELECT s.latitude, s.longitude, s.country, s.condition, n.city_id, n.city, n.distance_m
FROM store s LEFT JOIN nearest n USING (country, latitude, longitude)
