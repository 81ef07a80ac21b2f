-- Parameters of unlabelled requests marked 'w' when seen with that value in good traffic, 'n' when only the parameter is known.
WITH q AS (SELECT unnest(string_split(substr(url, strpos(url, '?') + 1), '&')) AS part
           FROM access_log WHERE label = 'w' AND strpos(url, '?') > 0),
profile AS (SELECT DISTINCT split_part(part, '=', 1) AS param, substr(part, strpos(part, '=') + 1) AS value
            FROM q WHERE strpos(part, '=') > 0),
s AS (SELECT event_id, unnest(string_split(substr(url, strpos(url, '?') + 1), '&')) AS part
      FROM access_log WHERE label IS NULL AND strpos(url, '?') > 0),
pairs AS (SELECT DISTINCT event_id, split_part(part, '=', 1) AS param, substr(part, strpos(part, '=') + 1) AS value
          FROM s WHERE strpos(part, '=') > 0)
SELECT p.event_id, p.param, p.value,
       CASE WHEN EXISTS (SELECT 1 FROM profile f WHERE f.param = p.param AND f.value = p.value) THEN 'w' ELSE 'n' END AS label
FROM pairs p WHERE p.param IN (SELECT param FROM profile)
