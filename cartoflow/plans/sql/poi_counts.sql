-- prelude: store
SELECT country, condition, count(*)::BIGINT AS n_points FROM store GROUP BY ALL
