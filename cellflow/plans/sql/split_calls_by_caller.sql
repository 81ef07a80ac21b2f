-- Each call line with the route named by its text before the first space.
SELECT CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS route, line
FROM call_lines
