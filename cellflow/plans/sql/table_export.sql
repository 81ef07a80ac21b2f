-- Running qualifier:value concatenation per row of current userinfo cells.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1)
SELECT row_key, string_agg(qualifier || ':' || value, '') OVER (PARTITION BY row_key ORDER BY qualifier ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS text
FROM cur WHERE family = 'userinfo'
