-- Rows, cells and value bytes per key range among splits '1'..'9', empty ranges as zeros.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1),
b AS (SELECT *, CAST((row_key >= '1')::INT + (row_key >= '2')::INT + (row_key >= '3')::INT + (row_key >= '4')::INT + (row_key >= '5')::INT
  + (row_key >= '6')::INT + (row_key >= '7')::INT + (row_key >= '8')::INT + (row_key >= '9')::INT AS INTEGER) AS bucket FROM cur),
s AS (SELECT bucket, count(DISTINCT row_key) AS n_rows, count(*) AS n_cells, sum(strlen(value)) AS value_bytes FROM b GROUP BY bucket)
SELECT CAST(r.range AS INTEGER) AS bucket, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_cells, 0) AS n_cells,
       CAST(coalesce(s.value_bytes, 0) AS BIGINT) AS value_bytes
FROM range(0, 10) r LEFT JOIN s ON s.bucket = r.range
