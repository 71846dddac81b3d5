-- Every distinct test result with student, test attributes, session time and subject title.
SELECT a.title AS assessment_title, a.max_score, r.score, sn.session_date, a.letter, a.cycle,
       a.pre, a.mid, a.post, a.version, s.first_name, s.last_name, s.id, r.session_id,
       r.subject_id, sj.title AS subject_title
FROM (SELECT DISTINCT * FROM assessments_students) r
JOIN students s ON s.id = r.student_id
LEFT JOIN assessments a ON a.id = r.assessment_id
JOIN sessions sn ON sn.id = r.session_id
LEFT JOIN subjects sj ON sj.id = r.subject_id
