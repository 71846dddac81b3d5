-- Per grade level and subject title: scored results, students, mean normalized score.
WITH n AS (SELECT s.grade_level, sj.title AS subject_title, s.id, CASE WHEN a.max_score = 0 THEN NULL ELSE round_even(r.score / a.max_score * 100 * 100, 0) / 100 END AS ns
           FROM (SELECT DISTINCT * FROM assessments_students) r
           JOIN students s ON s.id = r.student_id
           LEFT JOIN assessments a ON a.id = r.assessment_id
           JOIN sessions sn ON sn.id = r.session_id
           LEFT JOIN subjects sj ON sj.id = r.subject_id)
SELECT grade_level, subject_title, count(*) AS results, count(DISTINCT id) AS students,
       avg(ns) AS mean_normalized
FROM n WHERE ns IS NOT NULL GROUP BY 1, 2
