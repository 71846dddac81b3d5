-- Per tutor and program over all sessions: students reported, substitute flag, sessions.
SELECT t.first_name, t.last_name, ss.tutor_id, pg.program_name,
       CAST(coalesce(sum(ss.student_count), 0) AS BIGINT) AS total_students,
       CASE WHEN bool_or(ss.substitute) THEN 'Yes' ELSE 'No' END AS substitute_flag,
       CAST(count(ss.id) AS BIGINT) AS sessions
FROM sessions ss
LEFT JOIN tutors t ON t.id = ss.tutor_id
LEFT JOIN programs pg ON pg.id = ss.program_id
WHERE t.first_name IS NOT NULL AND t.last_name IS NOT NULL AND ss.tutor_id IS NOT NULL
  AND pg.program_name IS NOT NULL
GROUP BY 1, 2, 3, 4
