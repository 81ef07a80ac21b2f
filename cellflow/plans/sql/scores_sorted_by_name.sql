-- All scores per name in ascending order from lines of consecutive name-score pairs.
WITH f AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM score_lines),
good AS (
  SELECT t FROM f
  WHERE len(t) % 2 = 0 AND len(t) > 0
    AND len(list_filter(generate_series(2, len(t), 2),
          lambda i: NOT (regexp_matches(t[i], '^[+-]?[0-9]+$')
                    AND coalesce(TRY_CAST(t[i] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)))) = 0),
pairs AS (SELECT t[i] AS name, CAST(t[i + 1] AS INTEGER) AS score
          FROM (SELECT t, unnest(generate_series(1, len(t) - 1, 2)) AS i FROM good))
SELECT name, row_number() OVER (PARTITION BY name ORDER BY score) AS position, score FROM pairs
