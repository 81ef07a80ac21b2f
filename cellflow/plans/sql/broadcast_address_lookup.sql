-- People records with the greatest town of their key from the address lookup.
WITH p AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM join_lines WHERE starts_with(file, 'people-')),
people AS (SELECT t[1] AS name, t[2] AS key, t[3] AS tag FROM p WHERE len(t) >= 2),
a AS (SELECT line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM join_lines WHERE starts_with(file, 'addr-')),
addr AS (SELECT t[1] AS key, max(regexp_extract(line, '(?s)^[ \t\n\r\f]*[^ \t\n\r\f]+[ \t\n\r\f]+(.*)$', 1)) AS town
         FROM a WHERE len(t) >= 2 GROUP BY t[1])
SELECT people.key, people.name, people.tag, addr.town FROM people JOIN addr USING (key)
