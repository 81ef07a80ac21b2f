-- For each catalogue seed book: its reader count and every distinct book its readers read.
WITH e AS (SELECT DISTINCT row_key AS reader, qualifier AS book FROM reading_cells),
sr AS (SELECT book AS seed, reader FROM e WHERE starts_with(book, 'b000000')),
n AS (SELECT seed, count(*) AS n_readers FROM sr GROUP BY seed)
SELECT DISTINCT sr.seed, n.n_readers, e.book AS item FROM sr JOIN e USING (reader) JOIN n USING (seed)
