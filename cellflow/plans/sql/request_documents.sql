-- Parameters are cut straight out of the URL.
WITH seen AS (SELECT DISTINCT event_id, url FROM access_log),
parts AS (SELECT event_id, CASE WHEN contains(url, '?') THEN string_split(substr(url, instr(url, '?') + 1), '&') ELSE [] END AS p FROM seen),
given AS (SELECT event_id, [substr(x, 3) FOR x IN p IF starts_with(x, 'q=')] AS q,
          [substr(x, 6) FOR x IN p IF starts_with(x, 'lang=')] AS lang, [substr(x, 6) FOR x IN p IF starts_with(x, 'page=')] AS page FROM parts)
SELECT event_id, CASE WHEN len(q) > 0 THEN q END, lang[1],
       CASE WHEN regexp_full_match(page[1], '[0-9]{1,18}') THEN page[1]::BIGINT END FROM given
