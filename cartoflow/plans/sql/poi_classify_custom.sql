SELECT id, latitude, longitude, condition FROM (
  SELECT id, latitude, longitude,
         list_filter([t.value FOR t IN tags],
                     lambda v: v IN ('school', 'bench', 'cafe', 'guest_house'))[1] AS condition
  FROM osm_nodes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0)
WHERE condition IS NOT NULL
