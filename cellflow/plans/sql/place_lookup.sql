-- Ids and names of every place's ancestors and direct children.
WITH RECURSIVE up(id, anc) AS (
  SELECT c.id, c.parent_id FROM place_nodes c JOIN place_nodes p ON p.id = c.parent_id
  UNION
  SELECT up.id, p.id FROM up JOIN place_nodes m ON m.id = up.anc JOIN place_nodes p ON p.id = m.parent_id)
SELECT up.id AS node, 'parent' AS relation, up.anc AS other_id, a.name AS other_name FROM up JOIN place_nodes a ON a.id = up.anc
UNION ALL SELECT c.parent_id, 'child', c.id, c.name FROM place_nodes c JOIN place_nodes p ON p.id = c.parent_id
