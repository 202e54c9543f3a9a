-- prelude: regions
SELECT request_id,
  CASE WHEN country IS NULL THEN 'null_country'
       WHEN country NOT IN (SELECT country FROM named) THEN 'unknown_country'
       WHEN param NOT IN ('hospital', 'pharmacy', 'hotel', 'hostel', 'bar', 'cafe', 'pub',
                          'nightclub', 'restaurant', 'parking') THEN 'unknown_category'
       ELSE 'ok' END AS status
FROM (SELECT DISTINCT request_id, country, param FROM selection_requests)
