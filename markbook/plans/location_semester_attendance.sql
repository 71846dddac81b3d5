-- Per location and semester: sessions with attendance, marks, absences, distinct students.
SELECT s.location_id, s.semester_id, count(DISTINCT a.session_id) AS sessions,
       count(*) AS marks, count(*) FILTER (WHERE a.absent) AS absences,
       count(DISTINCT a.student_id) AS students
FROM (SELECT DISTINCT * FROM session_students) a JOIN sessions s ON s.id = a.session_id
GROUP BY 1, 2
