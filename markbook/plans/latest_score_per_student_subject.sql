-- Per student and subject: the result of the latest dated session, ties to the higher
-- session id, test id, then score (null lowest).
WITH r AS (SELECT r.*, sn.session_date
           FROM (SELECT DISTINCT * FROM assessments_students) r
           JOIN sessions sn ON sn.id = r.session_id
           WHERE r.subject_id IS NOT NULL AND sn.session_date IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY student_id, subject_id
        ORDER BY session_date DESC, session_id DESC, assessment_id DESC, score DESC NULLS LAST) AS rn
      FROM r)
SELECT r.student_id, r.subject_id, r.session_id, r.assessment_id, r.session_date, r.score,
       CASE WHEN a.max_score = 0 THEN NULL ELSE round_even(r.score / a.max_score * 100 * 100, 0) / 100 END AS normalized_score
FROM k r LEFT JOIN assessments a ON a.id = r.assessment_id
WHERE rn = 1
