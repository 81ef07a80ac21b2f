-- Word counts tagged with the lower-cased ASCII initial, else 'other'.
WITH wc AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
  GROUP BY word)
SELECT CASE WHEN regexp_matches(substr(word, 1, 1), '^[A-Za-z]$') THEN lower(substr(word, 1, 1)) ELSE 'other' END AS route,
       word, count
FROM wc
