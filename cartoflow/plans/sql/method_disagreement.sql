-- prelude: methods
, winners AS (
  SELECT rid,
         max(region_id) FILTER (WHERE method = 'angle_sum') AS region_angle_sum,
         max(region_id) FILTER (WHERE method = 'crossing') AS region_crossing,
         max(region_id) FILTER (WHERE method = 'segment_ray') AS region_segment_ray,
         max(region_id) FILTER (WHERE method = 'quantized') AS region_quantized
  FROM m_in GROUP BY rid
)
SELECT p.id, p.latitude, p.longitude, w.region_angle_sum, w.region_crossing,
       w.region_segment_ray, w.region_quantized
FROM pts p JOIN winners w USING (rid)
WHERE w.region_angle_sum IS DISTINCT FROM w.region_crossing
   OR w.region_crossing IS DISTINCT FROM w.region_segment_ray
   OR w.region_segment_ray IS DISTINCT FROM w.region_quantized
