-- Ten most frequent tokens per file, ties by word.
WITH tf AS (
  SELECT file, word, count(*) AS count
  FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
  GROUP BY file, word),
r AS (SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM tf)
SELECT file, rank, word, count FROM r WHERE rank <= 10
