-- Distinct reader keys with their total number.
SELECT row_key, count(*) OVER () AS n_rows FROM (SELECT DISTINCT row_key FROM reading_cells)
