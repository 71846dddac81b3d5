-- Per student, subject, program and day: that day's marks in session-time order.
SELECT s.id, CASE WHEN a.subject_id IS NULL THEN 'NA' ELSE sj.title END AS subject,
       pg.program_name, CAST(st.session_date AS DATE) AS day,
       string_agg(CASE WHEN a.absent THEN 'A' ELSE 'P' END, ' ,' ORDER BY st.session_date, a.id)
         AS marks,
       count(*) AS mark_count
FROM (SELECT DISTINCT * FROM session_students) a
JOIN students s ON s.id = a.student_id
JOIN sessions st ON st.id = a.session_id
LEFT JOIN subjects sj ON sj.id = a.subject_id
LEFT JOIN programs pg ON pg.id = st.program_id
WHERE st.session_date IS NOT NULL
GROUP BY 1, 2, 3, 4
