-- Nothing of the older version is left.
SELECT row_key, family, qualifier, value, ts FROM (SELECT DISTINCT * FROM product_cells WHERE ts >= 1741305600000)
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1
