-- Per lower-cased domain and UTC hour: distinct request ids, distinct addresses, distinct cookies.
WITH one AS (SELECT DISTINCT ON (event_id) event_id, ts, ip, domain, cookie FROM access_log WHERE ts IS NOT NULL)
SELECT lower(domain) AS domain, date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS requests,
       count(DISTINCT ip) AS ips, count(DISTINCT cookie) AS visitors
FROM one GROUP BY 1, 2
