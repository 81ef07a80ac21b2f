-- Current product cells re-keyed by moving the last three characters to the front.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM product_cells) WHERE rn = 1)
SELECT CASE WHEN length(row_key) > 3 THEN right(row_key, 3) || left(row_key, length(row_key) - 3) ELSE row_key END AS row_key,
       row_key AS source_key, family, qualifier, value, ts FROM cur
