WITH typed AS (
  SELECT geonameid, geojson, CASE WHEN json_valid(geojson) THEN geojson->>'$.type' END AS t
  FROM shapes
)
SELECT geonameid, t AS geom_type,
       [json_transform(geojson, '{"coordinates": "DOUBLE[][][]"}').coordinates] AS coordinates
FROM typed WHERE t = 'Polygon'
UNION ALL
SELECT geonameid, t, json_transform(geojson, '{"coordinates": "DOUBLE[][][][]"}').coordinates
FROM typed WHERE t = 'MultiPolygon'
UNION ALL
SELECT geonameid, t, NULL FROM typed WHERE t IS NULL OR t NOT IN ('Polygon', 'MultiPolygon')
