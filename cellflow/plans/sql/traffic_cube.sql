-- All eight choices of domain, day and label.
WITH seen AS (SELECT DISTINCT event_id, lower(domain) AS domain, ts::DATE AS day, label FROM access_log)
SELECT domain, day, label, grouping(domain) = 1, grouping(day) = 1, grouping(label) = 1, count(*)
FROM seen GROUP BY CUBE (domain, day, label)
