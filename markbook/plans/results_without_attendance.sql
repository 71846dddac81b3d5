-- Results whose student has no attendance row in that session.
SELECT r.student_id, r.assessment_id, r.session_id, r.subject_id, r.score,
       r.student_id IN (SELECT id FROM students) AS student_known,
       r.session_id IN (SELECT id FROM sessions) AS session_known
FROM (SELECT DISTINCT * FROM assessments_students) r
WHERE NOT EXISTS (SELECT 1 FROM session_students x
                  WHERE x.student_id = r.student_id AND x.session_id = r.session_id)
