-- Current product cells numbered in row, family, qualifier order.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM product_cells) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS position, row_key, family, qualifier, value, ts FROM cur
