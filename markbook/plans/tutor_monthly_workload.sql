-- Per tutor id and month: sessions, minutes, substitute sessions, students reported, locations.
SELECT tutor_id, CAST(date_trunc('month', session_date) AS DATE) AS month, count(*) AS sessions,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS minutes,
       count(*) FILTER (WHERE substitute) AS substitute_sessions,
       CAST(coalesce(sum(student_count), 0) AS BIGINT) AS students_reported,
       count(DISTINCT location_id) AS locations
FROM sessions WHERE tutor_id IS NOT NULL AND session_date IS NOT NULL
GROUP BY 1, 2
