-- Attendance rows pointing at a missing student or session.
SELECT * FROM (
  SELECT a.id, a.student_id, a.session_id,
         a.student_id NOT IN (SELECT id FROM students) AS missing_student,
         a.session_id NOT IN (SELECT id FROM sessions) AS missing_session
  FROM (SELECT DISTINCT * FROM session_students) a)
WHERE missing_student OR missing_session
