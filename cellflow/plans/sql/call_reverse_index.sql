-- Callers of each callee, each followed by '|', in binary order with repeats.
WITH f AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM call_lines),
calls AS (SELECT t[1] AS caller, t[2] AS callee FROM f WHERE len(t) >= 2)
SELECT callee, string_agg(caller || '|', '' ORDER BY caller) AS callers FROM calls GROUP BY callee
