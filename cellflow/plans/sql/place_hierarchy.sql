-- Name, all-ancestor and direct-child cells of every place.
WITH RECURSIVE up(id, anc) AS (
  SELECT c.id, c.parent_id FROM place_nodes c JOIN place_nodes p ON p.id = c.parent_id
  UNION
  SELECT up.id, p.id FROM up JOIN place_nodes m ON m.id = up.anc JOIN place_nodes p ON p.id = m.parent_id)
SELECT id AS row_key, 'name' AS family, 'name' AS qualifier, name AS value FROM place_nodes
UNION ALL SELECT up.id, 'parent', up.anc, a.level FROM up JOIN place_nodes a ON a.id = up.anc
UNION ALL SELECT c.parent_id, 'child', c.id, c.level FROM place_nodes c JOIN place_nodes p ON p.id = c.parent_id
