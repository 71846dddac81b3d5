-- Per tutor and student: sessions together, sessions attended, first and last day.
SELECT s.tutor_id, a.student_id, count(DISTINCT a.session_id) AS sessions,
       count(DISTINCT CASE WHEN a.absent IS NOT TRUE THEN a.session_id END) AS attended,
       min(CAST(s.session_date AS DATE)) AS first_day, max(CAST(s.session_date AS DATE)) AS last_day
FROM (SELECT DISTINCT * FROM session_students) a JOIN sessions s ON s.id = a.session_id
WHERE s.tutor_id IS NOT NULL
GROUP BY 1, 2
