-- Distinct (param, value) pairs of query strings of requests labelled 'w'.
WITH q AS (SELECT unnest(string_split(substr(url, strpos(url, '?') + 1), '&')) AS part
           FROM access_log WHERE label = 'w' AND strpos(url, '?') > 0)
SELECT DISTINCT split_part(part, '=', 1) AS param, substr(part, strpos(part, '=') + 1) AS value
FROM q WHERE strpos(part, '=') > 0
