-- prelude: store
, counts AS (
  SELECT country AS req_country, param, count(*)::BIGINT AS n_requests
  FROM (SELECT DISTINCT request_id, country, param FROM selection_requests)
  WHERE country IS NOT NULL GROUP BY ALL
), sizes AS (
  SELECT country, condition, count(*)::BIGINT AS n_points FROM store GROUP BY ALL
), ranked AS (
  SELECT row_number() OVER (ORDER BY c.n_requests DESC, c.req_country COLLATE "C",
                                     c.param COLLATE "C")::INT AS rank,
         c.req_country AS country, c.param, c.n_requests,
         coalesce(s.n_points, 0)::BIGINT AS n_points
  FROM counts c LEFT JOIN sizes s ON s.country = c.req_country AND s.condition = c.param
)
SELECT rank, country, param, n_requests, n_points FROM ranked WHERE rank <= 10
