-- Distinct actions of one UTC day.
SELECT DISTINCT user_id, ts, action FROM user_actions WHERE ts >= 1741132800000 AND ts < 1741219200000
