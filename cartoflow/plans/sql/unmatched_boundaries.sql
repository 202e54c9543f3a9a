SELECT coalesce(s.geonameid, c.geonameid) AS geonameid,
       CASE WHEN s.geonameid IS NULL THEN 'country_info_only' ELSE 'shapes_only' END AS side,
       c.country
FROM shapes s FULL OUTER JOIN country_info c ON s.geonameid = c.geonameid
WHERE s.geonameid IS NULL OR c.geonameid IS NULL
