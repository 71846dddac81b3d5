-- Per student and subject with pre and post results: counts, means and the gain.
WITH n AS (SELECT r.student_id, r.subject_id, a.pre, a.post, CASE WHEN a.max_score = 0 THEN NULL ELSE round_even(r.score / a.max_score * 100 * 100, 0) / 100 END AS ns
           FROM (SELECT DISTINCT * FROM assessments_students) r
           JOIN assessments a ON a.id = r.assessment_id)
SELECT student_id, subject_id, count(*) FILTER (WHERE pre) AS pre_results,
       count(*) FILTER (WHERE post) AS post_results,
       avg(ns) FILTER (WHERE pre) AS pre_mean, avg(ns) FILTER (WHERE post) AS post_mean,
       avg(ns) FILTER (WHERE post) - avg(ns) FILTER (WHERE pre) AS gain
FROM n WHERE ns IS NOT NULL AND subject_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE pre) > 0 AND count(*) FILTER (WHERE post) > 0
