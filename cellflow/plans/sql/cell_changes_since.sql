-- Cells that are new or whose value differs from the one before the given time.
WITH new AS (SELECT * FROM user_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1),
old AS (SELECT * FROM user_cells WHERE ts < 1741305600000
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1)
SELECT row_key, family, qualifier, old.value AS old_value, new.value AS new_value
FROM new LEFT JOIN old USING (row_key, family, qualifier) WHERE old.value IS DISTINCT FROM new.value
