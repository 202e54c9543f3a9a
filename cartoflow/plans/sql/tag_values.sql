SELECT id, [t.value FOR t IN tags] AS tag_values FROM osm_nodes WHERE tags IS NOT NULL
