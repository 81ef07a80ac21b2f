-- Every integer of the number files in ascending order, numbered 1..n.
WITH v AS (SELECT TRY_CAST(trim(line, ' ') AS BIGINT) AS value FROM number_lines
           WHERE regexp_matches(trim(line, ' '), '^[+-]?[0-9]+$'))
SELECT row_number() OVER (ORDER BY value) AS rank, value FROM v WHERE value IS NOT NULL
