-- What the visits are once every request has arrived.
WITH seen AS (SELECT DISTINCT event_id, cookie, ts FROM access_log WHERE ts IS NOT NULL AND cookie IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS begins
           FROM seen WINDOW w AS (PARTITION BY cookie ORDER BY ts, event_id)),
visits AS (SELECT *, sum(begins) OVER (PARTITION BY cookie ORDER BY ts, event_id) AS visit FROM marked)
SELECT cookie, min(ts) AS started, max(ts) AS ended, count(*) AS requests FROM visits GROUP BY cookie, visit
