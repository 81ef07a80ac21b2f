-- One typed row per user from current cells, both list encodings decoded.
WITH cur AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1),
w AS (SELECT row_key,
        max(CASE WHEN family = 'userinfo' AND qualifier = 'name' THEN value END) AS name,
        max(CASE WHEN family = 'userinfo' AND qualifier = 'age' THEN value END) AS age,
        max(CASE WHEN family = 'userinfo' AND qualifier = 'city' THEN value END) AS city,
        max(CASE WHEN family = 'userinfo' AND qualifier = 'productid' THEN value END) AS pl
      FROM cur GROUP BY row_key)
SELECT row_key, name,
       CASE WHEN regexp_matches(age, '^[+-]?[0-9]+$') THEN TRY_CAST(age AS BIGINT) END AS age, city,
       CASE WHEN pl IS NOT NULL THEN list_filter(list_transform(string_split_regex(
         CASE WHEN starts_with(pl, '[') AND ends_with(pl, ']') AND length(pl) >= 2 THEN substr(pl, 2, length(pl) - 2) ELSE pl END,
         '[;,]'), lambda x: trim(x, ' ')), lambda x: x <> '') END AS product_ids
FROM w
