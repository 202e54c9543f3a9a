-- prelude: store
SELECT country, condition, count(*)::BIGINT AS n_points, avg(latitude) AS center_lat,
       avg(longitude) AS center_lon, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon
FROM store GROUP BY ALL
