-- Clients with unlabelled requests that hold an unknown value of a known parameter.
WITH seen AS (SELECT DISTINCT event_id, ip, url, label FROM access_log),
parts AS (SELECT event_id, label, unnest(string_split(substr(url, instr(url, '?') + 1), '&')) AS part
          FROM seen WHERE instr(url, '?') > 0),
pairs AS (SELECT event_id, label, substr(part, 1, instr(part, '=') - 1) AS param, substr(part, instr(part, '=') + 1) AS value
          FROM parts WHERE instr(part, '=') > 0),
good AS (SELECT DISTINCT param, value FROM pairs WHERE label = 'w'),
suspicious AS (SELECT DISTINCT event_id FROM pairs WHERE label IS NULL AND param IN (SELECT param FROM good)
               AND (param, value) NOT IN (SELECT (param, value) FROM good))
SELECT ip, count(*) AS requests, count(s.event_id) AS suspicious
FROM seen LEFT JOIN suspicious s USING (event_id) WHERE label IS NULL AND ip <> '' GROUP BY ip HAVING suspicious > 0
