SELECT geonameid, geojson FROM shapes
