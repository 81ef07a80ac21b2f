-- A line of hyphens for each caller, then the caller's lines by callee.
WITH fields AS (SELECT line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM call_lines),
calls AS (SELECT f[1] AS caller, f[2] AS callee, line FROM fields WHERE len(f) >= 2)
SELECT caller, row_number() OVER (PARTITION BY caller ORDER BY callee, line) AS position, line FROM calls
UNION ALL SELECT DISTINCT caller, 0, repeat('-', 26) FROM calls
