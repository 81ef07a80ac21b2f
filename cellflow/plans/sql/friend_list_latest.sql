-- The friends in each person's newest save.
SELECT person_id, coalesce(list(DISTINCT friend_id ORDER BY friend_id) FILTER (friend_id IS NOT NULL), []) AS friends, ts
FROM friend_puts p WHERE ts = (SELECT max(ts) FROM friend_puts q WHERE q.person_id = p.person_id)
GROUP BY person_id, ts
