-- Per student, subject and program: minutes, absences, all marks and attended marks.
WITH ext AS (
  SELECT s.id, s.first_name, s.last_name, a.absent, a.duration,
         CASE WHEN a.subject_id IS NULL THEN 'NA' ELSE sj.title END AS subject, pg.program_name
  FROM (SELECT DISTINCT * FROM session_students) a
  JOIN students s ON s.id = a.student_id
  JOIN sessions st ON st.id = a.session_id
  LEFT JOIN subjects sj ON sj.id = a.subject_id
  LEFT JOIN programs pg ON pg.id = st.program_id)
SELECT id, first_name, last_name, subject, program_name,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS duration_total,
       CAST(count(*) FILTER (WHERE absent) AS BIGINT) AS absent_count,
       CAST(count(*) AS BIGINT) AS present_count,
       CAST(count(*) FILTER (WHERE absent IS NOT TRUE) AS BIGINT) AS attended
FROM ext
WHERE id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND subject IS NOT NULL AND program_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
