-- prelude: history
SELECT id, state.country, state.condition, state.latitude, state.longitude,
       since AS valid_from, until AS valid_to
FROM periods WHERE name <> ''
