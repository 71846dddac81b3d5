-- Results that cannot be normalized or exceed the maximum, with the first problem found.
SELECT * FROM (
  SELECT r.student_id, r.assessment_id, r.session_id, r.score, a.max_score,
         CASE WHEN a.id IS NULL THEN 'no_test'
              WHEN a.max_score IS NULL OR a.max_score = 0 THEN 'no_max'
              WHEN r.score > a.max_score THEN 'over_max'
              WHEN r.score < 0 THEN 'negative' END AS problem
  FROM (SELECT DISTINCT * FROM assessments_students) r
  LEFT JOIN assessments a ON a.id = r.assessment_id)
WHERE problem IS NOT NULL
