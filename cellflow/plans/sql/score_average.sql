-- Truncated integer mean per name of 'name score' records.
WITH f AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM score_lines),
ok AS (
  SELECT t[1] AS name, TRY_CAST(t[2] AS BIGINT) AS score FROM f
  WHERE len(t) >= 2 AND regexp_matches(t[2], '^[+-]?[0-9]+$')
    AND TRY_CAST(t[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647)
SELECT name, CAST(sum(score) // count(*) AS BIGINT) AS average FROM ok GROUP BY name
