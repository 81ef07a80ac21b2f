-- Usable requests (time and address known) once per id, with their UTC day.
SELECT DISTINCT ON (event_id) event_id, ts, ip, domain, url, referer, cookie, login_id, label,
       CAST(timezone('UTC', ts) AS DATE) AS day
FROM access_log WHERE ts IS NOT NULL AND ip <> ''
