-- Valid node rows with finite coordinates, numbered.
, pts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, id, latitude, longitude, tags
  FROM osm_nodes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0
    AND isfinite(latitude) AND isfinite(longitude)
)
