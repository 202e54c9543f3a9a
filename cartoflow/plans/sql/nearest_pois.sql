-- prelude: store
, reqs AS (
  SELECT DISTINCT request_id, latitude, longitude, category FROM nearby_requests
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
  SELECT r.request_id, s.latitude, s.longitude, s.country,
    2 * 6371008.8 * asin(sqrt(least(1.0,
      pow(sin(radians(s.latitude - r.latitude) / 2), 2)
      + cos(radians(r.latitude)) * cos(radians(s.latitude))
        * pow(sin(radians(s.longitude - r.longitude) / 2), 2)))) AS distance_m
  FROM reqs r JOIN store s ON s.condition = r.category
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY distance_m, latitude, longitude)::INT AS rank
  FROM pairs
)
SELECT request_id, rank, latitude, longitude, country, distance_m FROM ranked WHERE rank <= 5
