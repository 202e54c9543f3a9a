SELECT request_id,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_location'
       WHEN NOT isfinite(latitude) OR NOT isfinite(longitude) OR abs(latitude) > 90
            OR abs(longitude) > 180 THEN 'bad_location'
       WHEN radius_m IS NULL OR radius_m <= 0 THEN 'bad_radius'
       WHEN category NOT IN ('hospital', 'pharmacy', 'hotel', 'hostel', 'bar', 'cafe', 'pub',
                             'nightclub', 'restaurant', 'parking') THEN 'unknown_category'
       ELSE 'ok' END AS status
FROM (SELECT DISTINCT request_id, latitude, longitude, radius_m, category FROM nearby_requests)
