-- Sum of current userinfo:age values.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT CAST(coalesce(sum(CAST(value AS BIGINT)), 0) AS BIGINT) AS sum FROM cur WHERE family = 'userinfo' AND qualifier = 'age'
