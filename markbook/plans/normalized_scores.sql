-- Every distinct result with its test's maximum and normalized score.
SELECT r.student_id, r.assessment_id, r.session_id, r.subject_id, r.score, a.max_score,
       CASE WHEN a.max_score = 0 THEN NULL ELSE round_even(r.score / a.max_score * 100 * 100, 0) / 100 END AS normalized_score
FROM (SELECT DISTINCT * FROM assessments_students) r
LEFT JOIN assessments a ON a.id = r.assessment_id
