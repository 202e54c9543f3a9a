-- prelude: store
SELECT country, condition, count(*)::BIGINT AS n_points, avg(latitude) AS center_lat,
       avg(longitude) AS center_lon
FROM store GROUP BY ALL
