-- Per session location: distinct attendance ids, absences among them, distinct students.
SELECT s.location_id, count(*) AS marks, count(*) FILTER (WHERE a.absent) AS absences,
       count(DISTINCT a.student_id) AS students
FROM (SELECT DISTINCT * FROM session_students) a JOIN sessions s ON s.id = a.session_id
GROUP BY 1
