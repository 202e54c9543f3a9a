-- prelude: regions
SELECT a.region_id AS region_a, b.region_id AS region_b, na.country AS country_a,
       nb.country AS country_b, count(*)::BIGINT AS n_points
FROM region_in a JOIN region_in b ON a.rid = b.rid AND a.region_id < b.region_id
JOIN region_names na ON na.region_id = a.region_id
JOIN region_names nb ON nb.region_id = b.region_id
GROUP BY ALL
