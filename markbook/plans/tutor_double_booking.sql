-- Tutors with two or more sessions starting at the same (non-midnight) moment.
SELECT tutor_id, session_date, count(*) AS sessions, list_sort(list(id)) AS session_ids,
       count(DISTINCT location_id) AS locations
FROM sessions
WHERE tutor_id IS NOT NULL AND session_date IS NOT NULL
  AND session_date <> CAST(CAST(session_date AS DATE) AS TIMESTAMP)
GROUP BY 1, 2 HAVING count(*) >= 2
