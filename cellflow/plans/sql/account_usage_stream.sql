-- Copies of a request agree in its id.
SELECT login_id, count(DISTINCT event_id) AS requests FROM access_log WHERE login_id IS NOT NULL GROUP BY login_id
