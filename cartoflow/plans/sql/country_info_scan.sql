SELECT geonameid, country FROM country_info
