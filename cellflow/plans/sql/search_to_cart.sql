-- Every search, view and addition of a user put together.
WITH acts AS (SELECT DISTINCT user_id, ts, action FROM user_actions WHERE ts IS NOT NULL)
SELECT a.user_id, max(s.ts) AS searched_at, a.ts AS added_at
FROM acts a JOIN acts s ON s.user_id = a.user_id AND starts_with(s.action, 'search ') AND s.ts >= a.ts - 86400000
JOIN acts v ON v.user_id = a.user_id AND v.action = 'view' AND v.ts > s.ts AND v.ts < a.ts
WHERE a.action = 'add to cart' GROUP BY a.user_id, a.ts
