-- Current cells with '030' <= row_key <= '035' and a qualifier containing 'name'.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT * FROM cur WHERE row_key >= '030' AND row_key <= '035' AND contains(lower(qualifier), 'name')
