-- prelude: store
SELECT country, condition, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon
FROM store GROUP BY ALL
