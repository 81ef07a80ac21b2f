-- Distinct userinfo row keys per four-character prefix.
SELECT substr(row_key, 1, 4) AS prefix, count(DISTINCT row_key) AS n_rows FROM user_cells WHERE family = 'userinfo' GROUP BY prefix
