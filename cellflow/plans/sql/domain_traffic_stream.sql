-- Distinct requests per lower-cased domain per UTC minute.
SELECT lower(domain) AS domain, date_trunc('minute', timezone('UTC', ts)) AS minute, count(DISTINCT event_id) AS requests
FROM access_log WHERE ts IS NOT NULL GROUP BY 1, 2
