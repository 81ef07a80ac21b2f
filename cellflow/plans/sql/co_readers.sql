-- For each seed reader: its book count, and every reader of each of its books.
WITH e AS (SELECT DISTINCT row_key AS reader, qualifier AS book FROM reading_cells),
si AS (SELECT reader AS seed, book AS item FROM e WHERE ends_with(reader, '000')),
n AS (SELECT seed, count(*) AS n_items FROM si GROUP BY seed)
SELECT si.seed, n.n_items, si.item, e.reader FROM si JOIN e ON e.book = si.item JOIN n USING (seed)
