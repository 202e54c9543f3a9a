WITH named AS (
  SELECT s.geonameid AS region_id, lower(c.country) AS country, s.geojson,
         CASE WHEN json_valid(s.geojson) THEN s.geojson->>'$.type' END AS t
  FROM shapes s JOIN country_info c ON s.geonameid = c.geonameid
  WHERE lower(c.country) IN (
    'albania', 'andorra', 'austria', 'belarus', 'belgium', 'bosnia and herzegovina',
    'bulgaria', 'croatia', 'czechia', 'denmark', 'estonia', 'finland', 'france', 'germany',
    'greece', 'hungary', 'iceland', 'ireland', 'italy', 'latvia', 'liechtenstein',
    'lithuania', 'luxembourg', 'malta', 'moldova', 'monaco', 'montenegro', 'netherlands',
    'north macedonia', 'norway', 'poland', 'portugal', 'romania', 'san marino', 'serbia',
    'slovakia', 'slovenia', 'spain', 'sweden', 'switzerland', 'ukraine', 'united kingdom')
), raw AS (
  SELECT region_id, country, t,
         [json_transform(geojson, '{"coordinates": "DOUBLE[][][]"}').coordinates] AS parts
  FROM named WHERE t = 'Polygon'
  UNION ALL
  SELECT region_id, country, t,
         json_transform(geojson, '{"coordinates": "DOUBLE[][][][]"}').coordinates
  FROM named WHERE t = 'MultiPolygon'
  UNION ALL
  SELECT region_id, country, t, NULL FROM named
  WHERE t IS NULL OR t NOT IN ('Polygon', 'MultiPolygon')
)
SELECT region_id, country, t AS border_type,
       list_transform(parts, lambda part: list_transform(part, lambda v:
         CASE WHEN len(v) = 0 OR v[1] = v[len(v)] THEN v ELSE list_append(v, v[1]) END))
         AS polygons
FROM raw
