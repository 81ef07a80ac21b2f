-- Summed number list of products having a value containing 'prian'.
WITH cur_u AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1),
cur_p AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM product_cells) WHERE rn = 1),
entries AS (
  SELECT row_key AS user_key,
         unnest(list_filter(list_transform(string_split_regex(
           CASE WHEN starts_with(value, '[') AND ends_with(value, ']') AND length(value) >= 2 THEN substr(value, 2, length(value) - 2) ELSE value END,
           '[;,]'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS entry
  FROM cur_u WHERE family = 'userinfo' AND qualifier = 'productid'),
purchases AS (
  SELECT user_key, CASE WHEN length(entry) > 3 THEN right(entry, 3) || left(entry, length(entry) - 3) ELSE entry END AS product_key
  FROM entries),
catalogue AS (
  SELECT row_key AS product_key,
         coalesce(max(CASE WHEN family = 'productinfo' AND qualifier = 'name' THEN value END),
                  max(CASE WHEN family = 'productinfo' AND qualifier = 'product' THEN value END)) AS product_name,
         max(CASE WHEN family = 'productinfo' AND qualifier = 'number' THEN value END) AS number
  FROM cur_p GROUP BY row_key),
quantity AS (
  SELECT product_key, CAST(coalesce(list_sum(list_transform(list_filter(list_transform(string_split_regex(
           CASE WHEN starts_with(number, '[') AND ends_with(number, ']') AND length(number) >= 2 THEN substr(number, 2, length(number) - 2) ELSE number END,
           '[;,]'), lambda x: trim(x, ' ')), lambda x: x <> ''), lambda x: CAST(x AS BIGINT))), 0) AS BIGINT) AS quantity
  FROM catalogue),
sales AS (SELECT product_key, count(*) AS sales FROM purchases GROUP BY product_key),
report AS (
  SELECT c.product_key, c.product_name, coalesce(s.sales, 0) AS sales, q.quantity, coalesce(s.sales, 0) * q.quantity AS total
  FROM catalogue c JOIN quantity q USING (product_key) LEFT JOIN sales s USING (product_key)),
matched AS (SELECT DISTINCT row_key AS product_key FROM cur_p WHERE contains(lower(value), 'prian')),
users AS (SELECT DISTINCT row_key AS user_key FROM cur_u
          WHERE family = 'userinfo' AND qualifier = 'name' AND contains(lower(value), 'mirela'))
SELECT product_key, quantity FROM quantity JOIN matched USING (product_key)
