-- Full outer merge of all join lines on their first digit-initial token.
WITH t AS (SELECT line, list_filter(string_split(line, ' '), lambda x: x <> '') AS toks FROM join_lines),
k AS (SELECT line, toks, list_filter(toks, lambda x: regexp_matches(x, '^[0-9]'))[1] AS key FROM t),
parts AS (
  SELECT key,
         CASE WHEN toks[1] <> key THEN line END AS lpart,
         CASE WHEN toks[1] = key THEN toks[2] END AS rpart
  FROM k WHERE key IS NOT NULL)
SELECT key,
       array_to_string(list_concat(
         coalesce(list_sort(list(lpart) FILTER (WHERE lpart IS NOT NULL)), []),
         coalesce(list_sort(list(rpart) FILTER (WHERE rpart IS NOT NULL)), [])), ' ') AS merged
FROM parts GROUP BY key
