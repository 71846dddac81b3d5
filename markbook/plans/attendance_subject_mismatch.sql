-- Attendance rows whose subject differs from their session's subject.
SELECT a.id, a.session_id, a.subject_id AS attendance_subject_id,
       s.subject_id AS session_subject_id, a.subject_id IN (SELECT id FROM subjects) AS known_subject
FROM (SELECT DISTINCT * FROM session_students) a JOIN sessions s ON s.id = a.session_id
WHERE a.subject_id IS NOT NULL AND s.subject_id IS NOT NULL AND a.subject_id <> s.subject_id
