-- Per session location and result subject: scored results, students, mean normalized score.
WITH n AS (SELECT sn.location_id, r.subject_id, r.student_id, CASE WHEN a.max_score = 0 THEN NULL ELSE round_even(r.score / a.max_score * 100 * 100, 0) / 100 END AS ns
           FROM (SELECT DISTINCT * FROM assessments_students) r
           LEFT JOIN assessments a ON a.id = r.assessment_id
           JOIN sessions sn ON sn.id = r.session_id)
SELECT location_id, subject_id, count(*) AS results, count(DISTINCT student_id) AS students,
       avg(ns) AS mean_normalized
FROM n WHERE ns IS NOT NULL GROUP BY 1, 2
