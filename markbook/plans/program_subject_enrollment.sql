-- Per program and subject label: distinct students, marks, first and last day taught.
SELECT pg.program_name, CASE WHEN a.subject_id IS NULL THEN 'NA' ELSE sj.title END AS subject,
       count(DISTINCT s.id) AS students, count(*) AS marks,
       min(CAST(st.session_date AS DATE)) AS first_day, max(CAST(st.session_date AS DATE)) AS last_day
FROM (SELECT DISTINCT * FROM session_students) a
JOIN students s ON s.id = a.student_id
JOIN sessions st ON st.id = a.session_id
LEFT JOIN subjects sj ON sj.id = a.subject_id
LEFT JOIN programs pg ON pg.id = st.program_id
GROUP BY 1, 2
