-- Postings 'file:count;' per token, files in binary order.
WITH tf AS (
  SELECT word, file, count(*) AS n
  FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
  GROUP BY word, file)
SELECT word, string_agg(file || ':' || n::VARCHAR || ';', '' ORDER BY file) AS postings
FROM tf GROUP BY word
