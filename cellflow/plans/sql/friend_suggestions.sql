-- The ten people on most of the friends' newest lists who are not on one's own.
WITH newest AS (SELECT person_id, max(ts) AS ts FROM friend_puts GROUP BY ALL),
links AS (SELECT DISTINCT person_id, friend_id FROM friend_puts JOIN newest USING (person_id, ts)
          WHERE friend_id IS NOT NULL),
found AS (SELECT a.person_id, b.friend_id AS suggested_id, count(*) AS common
          FROM links a JOIN links b ON b.person_id = a.friend_id WHERE b.friend_id <> a.person_id GROUP BY ALL)
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY common DESC, suggested_id) AS position,
       suggested_id, common
FROM found ANTI JOIN (SELECT person_id, friend_id AS suggested_id FROM links) USING (person_id, suggested_id)
QUALIFY position <= 10
