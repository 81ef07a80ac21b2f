-- Product row keys against 15 hex split points 62500000 * i.
SELECT row_key, CAST((SELECT count(*) FROM range(1, 16) s(i) WHERE lpad(lower(hex(s.i * 62500000)), 10, '0') <= row_key) AS INTEGER) AS bucket
FROM (SELECT DISTINCT row_key FROM product_cells)
