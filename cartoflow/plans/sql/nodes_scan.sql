SELECT id, latitude, longitude, tags FROM osm_nodes
