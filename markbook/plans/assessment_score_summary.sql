-- Per test id in the results: results, scored results, mean/min/max normalized score.
WITH n AS (SELECT r.assessment_id, CASE WHEN a.max_score = 0 THEN NULL ELSE round_even(r.score / a.max_score * 100 * 100, 0) / 100 END AS ns
           FROM (SELECT DISTINCT * FROM assessments_students) r
           LEFT JOIN assessments a ON a.id = r.assessment_id)
SELECT assessment_id, count(*) AS results, count(ns) AS scored, avg(ns) AS mean_normalized,
       min(ns) AS min_normalized, max(ns) AS max_normalized
FROM n GROUP BY 1
