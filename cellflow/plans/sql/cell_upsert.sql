-- Latest put per cell over base and update puts; the cut-off does not change the winner.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT row_key, family, qualifier, value, ts FROM cur
