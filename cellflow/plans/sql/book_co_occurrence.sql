-- Distinct readers of each seed book who read each book.
WITH e AS (SELECT DISTINCT row_key AS reader, qualifier AS book FROM reading_cells),
sr AS (SELECT book AS seed, reader FROM e WHERE starts_with(book, 'b000000'))
SELECT sr.seed, e.book AS item, count(*) AS count FROM sr JOIN e USING (reader) GROUP BY sr.seed, e.book
