-- Rows and age sum of the key range ['04', '06') holding '05123'.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT count(DISTINCT row_key) AS n_rows,
       CAST(coalesce(sum(CASE WHEN family = 'userinfo' AND qualifier = 'age' THEN CAST(value AS BIGINT) END), 0) AS BIGINT) AS age_sum
FROM cur WHERE row_key >= '04' AND row_key < '06'
