-- Sessions whose reported student count is missing or differs from the marks recorded.
WITH m AS (SELECT session_id, count(*) AS marked, count(DISTINCT student_id) AS students
           FROM (SELECT DISTINCT * FROM session_students) GROUP BY 1)
SELECT s.id AS session_id, s.location_id, s.student_count AS reported,
       CAST(coalesce(m.marked, 0) AS BIGINT) AS marked,
       CAST(coalesce(m.students, 0) AS BIGINT) AS students,
       coalesce(m.marked, 0) - s.student_count AS difference
FROM sessions s LEFT JOIN m ON m.session_id = s.id
WHERE s.student_count IS NULL OR s.student_count <> coalesce(m.marked, 0)
