-- Occurrences of each token in each file.
SELECT word, file, count(*) AS count
FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
GROUP BY word, file
