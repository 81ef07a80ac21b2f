-- Visits of different cookies from one address that share an instant.
WITH seen AS (SELECT DISTINCT event_id, ip, cookie, ts FROM access_log WHERE ts IS NOT NULL AND cookie IS NOT NULL AND ip <> ''),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS begins
           FROM seen WINDOW w AS (PARTITION BY ip, cookie ORDER BY ts, event_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ip, cookie ORDER BY ts, event_id) AS visit FROM marked),
visits AS (SELECT ip, cookie, min(ts) AS started, max(ts) AS ended FROM numbered GROUP BY ip, cookie, visit)
SELECT a.ip, a.cookie, a.started, b.cookie, b.started, greatest(a.started, b.started), least(a.ended, b.ended)
FROM visits a JOIN visits b ON a.ip = b.ip AND a.cookie < b.cookie AND a.started <= b.ended AND b.started <= a.ended
