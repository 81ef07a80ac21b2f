-- Each two students with the courses that both take.
WITH taken AS (SELECT DISTINCT student_id, course_id FROM enrolments)
SELECT a.student_id, b.student_id AS classmate_id, list(a.course_id ORDER BY a.course_id) AS courses
FROM taken a JOIN taken b ON a.course_id = b.course_id AND a.student_id <> b.student_id GROUP BY ALL
