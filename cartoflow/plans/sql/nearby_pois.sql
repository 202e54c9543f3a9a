-- prelude: store
, reqs AS (
  SELECT DISTINCT request_id, latitude, longitude, radius_m, category FROM nearby_requests
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND radius_m > 0
), pairs AS (
  SELECT r.request_id, s.latitude, s.longitude, s.country, s.condition, r.radius_m,
    2 * 6371008.8 * asin(sqrt(least(1.0,
      pow(sin(radians(s.latitude - r.latitude) / 2), 2)
      + cos(radians(r.latitude)) * cos(radians(s.latitude))
        * pow(sin(radians(s.longitude - r.longitude) / 2), 2)))) AS distance_m
  FROM reqs r JOIN store s ON s.condition = r.category
)
SELECT request_id, latitude, longitude, country, condition, distance_m
FROM pairs WHERE distance_m <= radius_m
