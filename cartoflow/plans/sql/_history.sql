, states AS (
  SELECT p.id, p.version, {'country': n.country, 'condition': c.condition,
                           'latitude': p.latitude, 'longitude': p.longitude} AS state
  FROM winners w JOIN classified c USING (rid) JOIN pts p USING (rid)
  JOIN region_names n USING (region_id)
  WHERE c.condition IS NOT NULL
), effective AS (
  SELECT v.id, v.version, s.state,
         (SELECT max(o.timestamp) FROM versions o WHERE o.id = v.id AND o.version <= v.version) AS since
  FROM versions v LEFT JOIN states s USING (id, version)
), held AS (
  SELECT id, since, arg_max(coalesce(state::VARCHAR, ''), version) AS name,
         max_by(struct_pack(s := state), version).s AS state
  FROM effective GROUP BY id, since
), started AS (
  SELECT * FROM held QUALIFY name <> lag(name, 1, '') OVER (PARTITION BY id ORDER BY since)
), periods AS (
  SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since) AS until FROM started
)
