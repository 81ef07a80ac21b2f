-- Current cells whose row key contains '77' ignoring case.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT * FROM cur WHERE contains(lower(row_key), '77')
