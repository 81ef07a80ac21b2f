-- Whole rows whose current userinfo:age >= '60' as text, or that lack it.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT * FROM cur WHERE row_key NOT IN (
  SELECT row_key FROM cur WHERE family = 'userinfo' AND qualifier = 'age' AND NOT (value >= '60'))
