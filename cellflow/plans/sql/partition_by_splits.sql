-- Current user cells with their range among split keys '1'..'9'.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT *, CAST((row_key >= '1')::INT + (row_key >= '2')::INT + (row_key >= '3')::INT + (row_key >= '4')::INT + (row_key >= '5')::INT
  + (row_key >= '6')::INT + (row_key >= '7')::INT + (row_key >= '8')::INT + (row_key >= '9')::INT AS INTEGER) AS bucket FROM cur
