-- Token counts over every document line; tokens are runs of characters other than space, tab, LF, CR, FF.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
GROUP BY word
