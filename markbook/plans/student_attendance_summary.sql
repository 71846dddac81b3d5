-- Grouped student report at location 1, long form: totals per (student, subject, program)
-- and one cell per calendar day (marks of the day in time order, 'A' when none).
WITH ext AS (
  SELECT s.id, s.first_name, s.last_name, a.id AS row_id, a.absent, a.duration, st.session_date,
         CASE WHEN a.subject_id IS NULL THEN 'NA' ELSE sj.title END AS subject, pg.program_name
  FROM (SELECT DISTINCT * FROM session_students) a
  JOIN students s ON s.id = a.student_id
  JOIN sessions st ON st.id = a.session_id
  LEFT JOIN subjects sj ON sj.id = a.subject_id
  LEFT JOIN programs pg ON pg.id = st.program_id
  WHERE st.location_id = 1),
cal AS (SELECT min(CAST(session_date AS DATE)) AS lo, max(CAST(session_date AS DATE)) AS hi FROM ext),
days AS (SELECT CAST(d AS DATE) AS day FROM cal, generate_series(cal.lo, cal.hi, INTERVAL 1 DAY) g(d)),
kept AS (SELECT * FROM ext WHERE id IS NOT NULL AND first_name IS NOT NULL
         AND last_name IS NOT NULL AND subject IS NOT NULL AND program_name IS NOT NULL),
tot AS (SELECT id, first_name, last_name, subject, program_name,
               CAST(coalesce(sum(duration), 0) AS BIGINT) AS duration_total,
               CAST(count(*) FILTER (WHERE absent) AS BIGINT) AS absent_count,
               CAST(count(*) AS BIGINT) AS present_count
        FROM kept GROUP BY 1, 2, 3, 4, 5),
cells AS (SELECT id, first_name, last_name, subject, program_name,
                 CAST(session_date AS DATE) AS day,
                 string_agg(CASE WHEN absent THEN 'A' ELSE 'P' END, ' ,'
                            ORDER BY session_date, row_id) AS cell
          FROM kept WHERE session_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6),
grp AS (SELECT DISTINCT id, first_name, last_name, subject, program_name FROM cells)
SELECT t.id, t.first_name, t.last_name, t.subject, t.program_name, t.duration_total,
       t.absent_count, t.present_count, d.day, coalesce(c.cell, 'A') AS cell
FROM tot t
JOIN grp g ON g.id = t.id AND g.first_name = t.first_name AND g.last_name = t.last_name
          AND g.subject = t.subject AND g.program_name = t.program_name
CROSS JOIN days d
LEFT JOIN cells c ON c.id = t.id AND c.first_name = t.first_name AND c.last_name = t.last_name
                 AND c.subject = t.subject AND c.program_name = t.program_name AND c.day = d.day
