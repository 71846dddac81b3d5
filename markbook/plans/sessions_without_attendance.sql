-- Sessions with no attendance row at all.
SELECT s.id AS session_id, s.tutor_id, s.location_id, s.session_date, s.student_count
FROM sessions s WHERE s.id NOT IN (SELECT session_id FROM session_students)
