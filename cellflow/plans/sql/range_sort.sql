-- Values ranked within four equal-width ranges of width 16306.
WITH v AS (SELECT TRY_CAST(trim(line, ' ') AS BIGINT) AS value FROM number_lines
           WHERE regexp_matches(trim(line, ' '), '^[+-]?[0-9]+$'))
SELECT CAST(value // 16306 AS INTEGER) AS bucket,
       row_number() OVER (PARTITION BY value // 16306 ORDER BY value) AS rank, value
FROM v WHERE value IS NOT NULL
