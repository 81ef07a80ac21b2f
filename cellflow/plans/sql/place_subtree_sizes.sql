-- Depth and number of descendants of every place.
WITH RECURSIVE up(id, anc) AS (
  SELECT c.id, c.parent_id FROM place_nodes c JOIN place_nodes p ON p.id = c.parent_id
  UNION
  SELECT up.id, p.id FROM up JOIN place_nodes m ON m.id = up.anc JOIN place_nodes p ON p.id = m.parent_id),
d AS (SELECT id, count(*) AS depth FROM up GROUP BY id),
s AS (SELECT anc AS id, count(*) AS descendants FROM up GROUP BY anc)
SELECT n.id, n.level, CAST(coalesce(d.depth, 0) AS INTEGER) AS depth, coalesce(s.descendants, 0) AS descendants
FROM place_nodes n LEFT JOIN d USING (id) LEFT JOIN s USING (id)
