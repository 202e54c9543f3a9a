WITH valid_json AS (
  SELECT geonameid, geojson FROM shapes WHERE json_valid(geojson)
), polys AS (
  SELECT geonameid, [json_transform(geojson, '{"coordinates": "DOUBLE[][][]"}').coordinates]
         AS parts
  FROM valid_json WHERE geojson->>'$.type' = 'Polygon'
  UNION ALL
  SELECT geonameid, json_transform(geojson, '{"coordinates": "DOUBLE[][][][]"}').coordinates
  FROM valid_json WHERE geojson->>'$.type' = 'MultiPolygon'
), parts AS (
  SELECT geonameid, unnest(parts) AS rings, generate_subscripts(parts, 1) - 1 AS part FROM polys
), rings AS (
  SELECT geonameid, part, unnest(rings) AS v, generate_subscripts(rings, 1) - 1 AS ring FROM parts
)
SELECT geonameid, part::INT AS part, ring::INT AS ring,
       CASE WHEN v[1] = v[len(v)] THEN v ELSE list_append(v, v[1]) END AS vertices
FROM rings
