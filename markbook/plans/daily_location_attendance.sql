-- Per location and session day: sessions held, marks, absences, distinct students.
SELECT s.location_id, CAST(s.session_date AS DATE) AS day, count(DISTINCT s.id) AS sessions,
       count(a.id) AS marks, count(*) FILTER (WHERE a.absent) AS absences,
       count(DISTINCT a.student_id) AS students
FROM sessions s LEFT JOIN (SELECT DISTINCT * FROM session_students) a ON a.session_id = s.id
WHERE s.session_date IS NOT NULL
GROUP BY 1, 2
