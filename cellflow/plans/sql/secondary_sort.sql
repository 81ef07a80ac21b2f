-- Call lines grouped by caller, ordered by callee as text, then by the line.
WITH f AS (SELECT line, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM call_lines)
SELECT t[1] AS "group", row_number() OVER (PARTITION BY t[1] ORDER BY t[2], line) AS position, line
FROM f WHERE len(t) >= 2
