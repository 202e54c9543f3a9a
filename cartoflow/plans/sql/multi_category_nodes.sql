SELECT id, categories, categories[1] AS condition FROM (
  SELECT id, list_filter(words, lambda v, i: list_position(words, v) = i) AS categories FROM (
    SELECT id, list_filter([t.value FOR t IN tags], lambda v: v IN ('hospital', 'pharmacy',
      'hotel', 'hostel', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking')) AS words
    FROM osm_nodes
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0))
WHERE len(categories) >= 2
