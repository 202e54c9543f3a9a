-- Allow-listed regions as flat, closed ring edges.
WITH named AS (
  SELECT s.geonameid AS region_id, lower(c.country) AS country, s.geojson
  FROM shapes s JOIN country_info c ON s.geonameid = c.geonameid
  WHERE lower(c.country) IN (
    'albania', 'andorra', 'austria', 'belarus', 'belgium', 'bosnia and herzegovina',
    'bulgaria', 'croatia', 'czechia', 'denmark', 'estonia', 'finland', 'france', 'germany',
    'greece', 'hungary', 'iceland', 'ireland', 'italy', 'latvia', 'liechtenstein',
    'lithuania', 'luxembourg', 'malta', 'moldova', 'monaco', 'montenegro', 'netherlands',
    'north macedonia', 'norway', 'poland', 'portugal', 'romania', 'san marino', 'serbia',
    'slovakia', 'slovenia', 'spain', 'sweden', 'switzerland', 'ukraine', 'united kingdom')
), valid_json AS (
  SELECT * FROM named WHERE json_valid(geojson)
), polys AS (
  SELECT region_id, country,
         [json_transform(geojson, '{"coordinates": "DOUBLE[][][]"}').coordinates] AS parts
  FROM valid_json WHERE geojson->>'$.type' = 'Polygon'
  UNION ALL
  SELECT region_id, country,
         json_transform(geojson, '{"coordinates": "DOUBLE[][][][]"}').coordinates AS parts
  FROM valid_json WHERE geojson->>'$.type' = 'MultiPolygon'
), region_names AS (
  SELECT DISTINCT region_id, country FROM polys
), parts AS (
  SELECT region_id, unnest(parts) AS rings, generate_subscripts(parts, 1) AS part FROM polys
), rings AS (
  SELECT region_id, part, unnest(rings) AS v, generate_subscripts(rings, 1) AS ring FROM parts
), closed AS (
  SELECT region_id, part, ring,
         CASE WHEN v[1] = v[len(v)] THEN v ELSE list_append(v, v[1]) END AS v
  FROM rings
), edges AS (
  SELECT region_id, part, ring, v[i][1] AS x1, v[i][2] AS y1, v[i + 1][1] AS x2, v[i + 1][2] AS y2
  FROM (SELECT region_id, part, ring, v, unnest(range(1, len(v))) AS i FROM closed)
)
