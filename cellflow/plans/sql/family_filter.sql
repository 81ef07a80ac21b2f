-- Current cells of the three cell tables whose family < 'user'.
WITH allc AS (
  SELECT 'user_cells' AS source, * FROM user_cells UNION ALL
  SELECT 'product_cells', * FROM product_cells UNION ALL
  SELECT 'reading_cells', * FROM reading_cells),
cur AS (SELECT source, row_key, family, qualifier, value, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY source, row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn FROM allc) WHERE rn = 1)
SELECT * FROM cur WHERE family < 'user'
