-- A search is answered if a file holds as many of its distinct words as it has.
WITH found AS (SELECT DISTINCT user_id, ts, substr(action, 8) AS search FROM user_actions WHERE starts_with(action, 'search ')),
counted AS (SELECT search, count(*) AS searches, count(DISTINCT user_id) AS users FROM found GROUP BY search),
words AS (SELECT search, unnest(list_distinct(regexp_extract_all(search, '[^ \t\n\r\f]+'))) AS word FROM counted),
held AS (SELECT DISTINCT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
needed AS (SELECT search, count(*) AS n FROM words GROUP BY search),
answered AS (SELECT search FROM words JOIN held USING (word) GROUP BY search, file HAVING count(*) = (SELECT n FROM needed WHERE needed.search = words.search))
SELECT search, searches, users FROM counted WHERE search IN (SELECT search FROM needed) AND search NOT IN (SELECT search FROM answered)
