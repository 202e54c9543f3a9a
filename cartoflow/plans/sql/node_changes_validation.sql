SELECT seq, id, version, action, reason FROM (
  SELECT seq, id, version, action,
    CASE
      WHEN action NOT IN ('create', 'modify', 'delete') THEN 'unknown_action'
      WHEN action = 'create' AND version <> 1 THEN 'create_not_v1'
      WHEN action = 'delete' AND (latitude IS NOT NULL OR longitude IS NOT NULL
                                  OR coalesce(len(tags), 0) > 0) THEN 'delete_with_content'
      WHEN action IN ('create', 'modify') AND (latitude IS NULL OR longitude IS NULL)
        THEN 'missing_coordinate'
      WHEN action IN ('create', 'modify') AND (NOT isfinite(latitude) OR NOT isfinite(longitude)
        OR abs(latitude) > 90 OR abs(longitude) > 180) THEN 'bad_coordinate'
    END AS reason
  FROM node_changes)
WHERE reason IS NOT NULL
