-- Saves are numbered for each person; a period is a run of numbers without a gap.
WITH saves AS (SELECT person_id, ts, row_number() OVER (PARTITION BY person_id ORDER BY ts) AS n
               FROM (SELECT DISTINCT person_id, ts FROM friend_puts)),
listed AS (SELECT DISTINCT f.person_id, f.friend_id, f.ts, s.n FROM friend_puts f JOIN saves s USING (person_id, ts) WHERE f.friend_id IS NOT NULL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY person_id, friend_id ORDER BY n) AS run FROM listed),
periods AS (SELECT person_id, friend_id, min(ts) AS listed_from, max(n) AS last FROM runs GROUP BY person_id, friend_id, run)
SELECT p.person_id, p.friend_id, p.listed_from, s.ts FROM periods p LEFT JOIN saves s ON s.person_id = p.person_id AND s.n = p.last + 1
