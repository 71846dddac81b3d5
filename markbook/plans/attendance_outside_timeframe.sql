-- Attendance of limited-window students outside their enrollment window.
SELECT a.id, a.student_id, a.session_id, CAST(se.session_date AS DATE) AS session_day,
       st.timeframe_start, st.timeframe_end
FROM (SELECT DISTINCT * FROM session_students) a
JOIN students st ON st.id = a.student_id
JOIN sessions se ON se.id = a.session_id
WHERE st.timeframe AND st.timeframe_start IS NOT NULL AND se.session_date IS NOT NULL
  AND (CAST(se.session_date AS DATE) < st.timeframe_start
       OR (st.timeframe_end IS NOT NULL AND CAST(se.session_date AS DATE) > st.timeframe_end))
