-- Current cells passing any of: row_key >= '030', row_key <= '035', qualifier contains 'name'.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT * FROM cur WHERE row_key >= '030' OR row_key <= '035' OR contains(lower(qualifier), 'name')
