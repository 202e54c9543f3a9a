-- prelude: extract methods
, methods AS (
  SELECT unnest(['angle_sum', 'crossing', 'segment_ray', 'quantized']) AS method
), totals AS (
  SELECT extract, count(*)::BIGINT AS n_points FROM pts GROUP BY extract
), inside AS (
  SELECT p.extract, m.method, count(*)::BIGINT AS n_inside
  FROM pts p JOIN m_in m USING (rid) JOIN region_names n USING (region_id)
  WHERE n.country = p.extract
  GROUP BY ALL
)
SELECT t.extract, m.method, t.n_points, coalesce(i.n_inside, 0)::BIGINT AS n_inside,
       coalesce(i.n_inside, 0) / t.n_points AS share
FROM totals t CROSS JOIN methods m
LEFT JOIN inside i ON i.extract = t.extract AND i.method = m.method
