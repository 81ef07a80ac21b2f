-- A frame from each request until just before ten minutes later; the earliest of the fullest ones.
WITH seen AS (SELECT DISTINCT event_id, ip, ts FROM access_log WHERE ts IS NOT NULL AND ip <> ''),
windows AS (SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts
            RANGE BETWEEN CURRENT ROW AND INTERVAL 599999999 MICROSECOND FOLLOWING) AS n FROM seen)
SELECT ip, ts AS started, n AS requests FROM windows
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY n DESC, ts) = 1
