-- Per student id, over dated attendance in session-time order then row id: marks, the
-- longest run of absences and the run still open at the last mark.
WITH r AS (
  SELECT a.student_id, a.id, s.session_date, coalesce(a.absent, false) AS ab
  FROM (SELECT DISTINCT * FROM session_students) a JOIN sessions s ON s.id = a.session_id
  WHERE s.session_date IS NOT NULL),
g AS (
  SELECT student_id, ab,
         sum(CASE WHEN ab THEN 0 ELSE 1 END) OVER (
           PARTITION BY student_id ORDER BY session_date, id ROWS UNBOUNDED PRECEDING) AS grp
  FROM r),
runs AS (SELECT student_id, grp, count(*) FILTER (WHERE ab) AS len FROM g GROUP BY 1, 2),
per AS (SELECT student_id, count(*) AS marks, max(grp) AS last_grp FROM g GROUP BY 1)
SELECT p.student_id, p.marks, mx.longest AS longest_absent_run, l.len AS current_absent_run
FROM per p
JOIN (SELECT student_id, max(len) AS longest FROM runs GROUP BY 1) mx ON mx.student_id = p.student_id
JOIN runs l ON l.student_id = p.student_id AND l.grp = p.last_grp
