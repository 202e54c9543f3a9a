SELECT extract, id, latitude, longitude, condition FROM (
  SELECT extract, id, latitude, longitude,
         list_filter([try(decode(t.value)) FOR t IN tags], lambda v: v IN ('hospital', 'pharmacy',
           'hotel', 'hostel', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking'))[1]
           AS condition
  FROM extract_nodes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0)
WHERE condition IS NOT NULL
