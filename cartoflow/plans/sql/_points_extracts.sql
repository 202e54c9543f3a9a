-- Extract rows with finite coordinates, numbered.
, pts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, extract, id, latitude, longitude
  FROM extract_nodes
  WHERE isfinite(latitude) AND isfinite(longitude)
)
