-- Attendance between one test day of a student in a subject and the next.
WITH dated AS (
    SELECT id, session_date::DATE AS day FROM sessions WHERE session_date IS NOT NULL
), tests AS (
    SELECT r.student_id, r.subject_id, d.day, avg(round_even(r.score / t.max_score * 100 * 100, 0) / 100) AS score
    FROM (SELECT DISTINCT * FROM assessments_students) r
    JOIN assessments t ON t.id = r.assessment_id AND t.max_score <> 0
    JOIN dated d ON d.id = r.session_id
    WHERE r.subject_id IS NOT NULL AND r.score IS NOT NULL
    GROUP BY ALL
), following AS (
    SELECT student_id, subject_id, day AS test_day, lag(day) OVER w AS previous_day, lag(score) OVER w AS previous_score, score
    FROM tests WINDOW w AS (PARTITION BY student_id, subject_id ORDER BY day)
), marks AS (
    SELECT a.student_id, a.subject_id, d.day, a.duration
    FROM (SELECT DISTINCT ON (id) * FROM session_students) a JOIN dated d ON d.id = a.session_id
    WHERE NOT coalesce(a.absent, false)
)
SELECT f.*, count(m.day) AS marks, coalesce(sum(m.duration), 0)::BIGINT AS minutes
FROM following f
LEFT JOIN marks m ON m.student_id = f.student_id AND m.subject_id = f.subject_id
                 AND m.day > f.previous_day AND m.day <= f.test_day
WHERE f.previous_day IS NOT NULL
GROUP BY ALL
