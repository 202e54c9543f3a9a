SELECT s.geonameid AS region_id, lower(c.country) AS country
FROM shapes s JOIN country_info c ON s.geonameid = c.geonameid
WHERE lower(c.country) IN ('san marino', 'Italy', 'kosovo')
