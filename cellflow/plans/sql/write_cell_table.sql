-- Current product cells as stored.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM product_cells) WHERE rn = 1)
SELECT row_key, family, qualifier, value, ts FROM cur
