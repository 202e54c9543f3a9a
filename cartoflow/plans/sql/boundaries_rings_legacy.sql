WITH valid_json AS (
  SELECT geonameid, geojson FROM shapes WHERE json_valid(geojson)
), legacy AS (
  SELECT geonameid,
         [flatten(json_transform(geojson, '{"coordinates": "DOUBLE[][][]"}').coordinates)] AS polys
  FROM valid_json WHERE geojson->>'$.type' = 'Polygon'
  UNION ALL
  SELECT geonameid, flatten(json_transform(geojson, '{"coordinates": "DOUBLE[][][][]"}').coordinates)
  FROM valid_json WHERE geojson->>'$.type' = 'MultiPolygon'
)
SELECT geonameid, (generate_subscripts(polys, 1) - 1)::INT AS poly, unnest(polys) AS vertices
FROM legacy
