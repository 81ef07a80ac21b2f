-- Connected components of the reader-book graph, labelled by their smallest id.
WITH RECURSIVE e AS (
  SELECT DISTINCT row_key AS a, qualifier AS b FROM reading_cells
  UNION SELECT DISTINCT qualifier, row_key FROM reading_cells),
walk(id, label) AS (
  SELECT a, a FROM e
  UNION
  SELECT e.b, walk.label FROM walk JOIN e ON e.a = walk.id)
SELECT id, CASE WHEN starts_with(id, 'r') THEN 'reader' ELSE 'book' END AS kind, min(label) AS component
FROM walk GROUP BY id
