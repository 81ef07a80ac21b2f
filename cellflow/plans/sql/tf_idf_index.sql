-- Occurrences in the file times the logarithm of how rare the token is among files.
WITH words AS (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
tf AS (SELECT word, file, count(*) AS n FROM words GROUP BY ALL)
SELECT word, file, n * ln((SELECT count(DISTINCT file) FROM doc_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM tf
