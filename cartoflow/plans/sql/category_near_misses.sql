WITH words AS (
  SELECT ['hospital', 'pharmacy', 'hotel', 'hostel', 'bar', 'cafe', 'pub', 'nightclub',
          'restaurant', 'parking'] AS w
), vals AS (
  SELECT unnest([t.value FOR t IN tags]) AS value
  FROM osm_nodes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(tags) > 0
), counted AS (
  SELECT value, count(*)::BIGINT AS n_tags FROM vals WHERE value IS NOT NULL GROUP BY value
)
SELECT value, normalized, n_tags FROM (
  SELECT value, n_tags,
    CASE WHEN list_contains(w, lower(trim(value))) THEN lower(trim(value))
         ELSE list_filter([lower(trim(s)) FOR s IN string_split(value, ';')],
                          lambda s: list_contains(w, s))[1] END AS normalized
  FROM counted, words
  WHERE NOT list_contains(w, value))
WHERE normalized IS NOT NULL
