-- Reader-book cells in both directions with the current value.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM reading_cells) WHERE rn = 1)
SELECT 'u_b' AS direction, row_key, 'book' AS family, qualifier, value FROM cur
UNION ALL SELECT 'b_u', qualifier, 'user', row_key, value FROM cur
