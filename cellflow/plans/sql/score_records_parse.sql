-- Accepted 'name score' records with their file.
WITH f AS (SELECT file, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM score_lines)
SELECT file, t[1] AS name, CAST(t[2] AS INTEGER) AS score FROM f
WHERE len(t) >= 2 AND regexp_matches(t[2], '^[+-]?[0-9]+$')
  AND TRY_CAST(t[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647
