-- prelude: store
, projected AS (
  SELECT *, (longitude + 180) / 360 AS across, (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 AS down
  FROM (SELECT *, radians(greatest(least(latitude, 85.0511287798), -85.0511287798)) AS p FROM store)
), tiled AS (
  SELECT *, least(greatest(floor(across * pow(2, zoom)), 0), pow(2, zoom) - 1)::INT AS tile_x,
         least(greatest(floor(down * pow(2, zoom)), 0), pow(2, zoom) - 1)::INT AS tile_y
  FROM projected, (SELECT unnest(range(0, 19))::INT AS zoom)
)
SELECT country, condition, zoom, tile_x, tile_y, count(*) AS n_points,
       avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM tiled GROUP BY ALL
