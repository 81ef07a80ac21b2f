-- One info cell per non-null place attribute.
SELECT id AS row_key, 'info' AS family, q AS qualifier, v AS value, CAST(0 AS BIGINT) AS ts FROM (
  SELECT id, 'name' AS q, name AS v FROM place_nodes UNION ALL
  SELECT id, 'level', level FROM place_nodes UNION ALL
  SELECT id, 'parent_id', parent_id FROM place_nodes) WHERE v IS NOT NULL
