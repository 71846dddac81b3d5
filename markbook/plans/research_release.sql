-- Figures per student; locations and grade levels of fewer than ten students are withheld.
WITH marks AS (
    SELECT st.id, st.grade_level, s.location_id, a.absent, a.duration
    FROM (SELECT DISTINCT ON (id) * FROM session_students) a
    JOIN students st ON st.id = a.student_id JOIN sessions s ON s.id = a.session_id
), homes AS (
    SELECT DISTINCT ON (id) id, location_id FROM (SELECT id, location_id, count(*) AS n FROM marks GROUP BY ALL)
    ORDER BY id, n DESC, location_id
), scores AS (
    SELECT r.student_id AS id, round_even(r.score / t.max_score * 100 * 100, 0) / 100 AS score
    FROM (SELECT DISTINCT * FROM assessments_students) r JOIN sessions s ON s.id = r.session_id
    JOIN assessments t ON t.id = r.assessment_id WHERE t.max_score <> 0 AND r.score IS NOT NULL
), scored AS (
    SELECT id, count(*) AS results, avg(score) AS mean_score FROM scores GROUP BY ALL
), figures AS (
    SELECT id, grade_level, h.location_id, count(*) AS marks, count(*) FILTER (WHERE absent) AS absences,
           coalesce(sum(duration), 0)::BIGINT AS minutes
    FROM marks JOIN homes h USING (id) GROUP BY ALL
), placed AS (
    SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY grade_level, location_id) >= 10 THEN location_id END AS location_id)
    FROM figures
), graded AS (
    SELECT * REPLACE (CASE WHEN location_id IS NOT NULL OR count(*) OVER (PARTITION BY grade_level, location_id IS NULL) >= 10
                           THEN grade_level END AS grade_level)
    FROM placed
)
SELECT grade_level, location_id, marks, absences, minutes, coalesce(results, 0) AS results, mean_score
FROM graded LEFT JOIN scored USING (id)
QUALIFY grade_level IS NOT NULL OR location_id IS NOT NULL
     OR count(*) OVER (PARTITION BY grade_level IS NULL AND location_id IS NULL) >= 10
