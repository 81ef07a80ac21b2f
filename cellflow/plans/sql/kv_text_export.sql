-- login_id TAB cookie per request, a null side dropping the tab, two nulls no line.
SELECT CASE WHEN login_id IS NULL THEN cookie WHEN cookie IS NULL THEN login_id ELSE login_id || chr(9) || cookie END AS line
FROM access_log WHERE login_id IS NOT NULL OR cookie IS NOT NULL
