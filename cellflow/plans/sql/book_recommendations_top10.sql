-- Ten most co-read books per seed book, the seed left out, ties by book id.
WITH e AS (SELECT DISTINCT row_key AS reader, qualifier AS book FROM reading_cells),
sr AS (SELECT book AS seed, reader FROM e WHERE starts_with(book, 'b000000')),
co AS (SELECT sr.seed, e.book AS item, count(*) AS count FROM sr JOIN e USING (reader)
       WHERE e.book <> sr.seed GROUP BY sr.seed, e.book),
r AS (SELECT seed, CAST(row_number() OVER (PARTITION BY seed ORDER BY count DESC, item) AS INTEGER) AS rank, item, count FROM co)
SELECT seed, rank, item, count FROM r WHERE rank <= 10
