-- Time-keyed request cells: key = 13-digit epoch ms, '|', 19-digit id; families http and user.
WITH r AS (SELECT DISTINCT ON (event_id) * FROM access_log WHERE ts IS NOT NULL),
k AS (SELECT lpad(CAST((epoch_us(ts) // 1000) AS VARCHAR), 13, '0') || '|' || lpad(CAST(event_id AS VARCHAR), 19, '0') AS row_key,
             (epoch_us(ts) // 1000) AS ts, ip, domain, url, referer, cookie, login_id FROM r)
SELECT row_key, family, qualifier, value, ts FROM (
  SELECT row_key, 'http' AS family, 'ip' AS qualifier, ip AS value, ts FROM k UNION ALL
  SELECT row_key, 'http', 'domain', domain, ts FROM k UNION ALL
  SELECT row_key, 'http', 'url', url, ts FROM k UNION ALL
  SELECT row_key, 'http', 'referer', referer, ts FROM k UNION ALL
  SELECT row_key, 'user', 'cookie', cookie, ts FROM k UNION ALL
  SELECT row_key, 'user', 'login_id', login_id, ts FROM k) WHERE value IS NOT NULL
