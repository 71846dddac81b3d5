-- Student attendance extract rows whose attendance row has subject 7.
SELECT s.id, s.first_name, s.last_name, s.grade_level, a.id AS session_id, a.absent,
       a.duration, st.session_date, s.timeframe, s.timeframe_start, s.timeframe_end,
       CASE WHEN a.subject_id IS NULL THEN 'NA' ELSE sj.title END AS subject, pg.program_name
FROM (SELECT DISTINCT * FROM session_students) a
JOIN students s ON s.id = a.student_id
JOIN sessions st ON st.id = a.session_id
LEFT JOIN subjects sj ON sj.id = a.subject_id
LEFT JOIN programs pg ON pg.id = st.program_id
WHERE a.subject_id = 7
