-- Sessions whose tutor is null or unknown.
SELECT s.id AS session_id, s.tutor_id, s.location_id, s.session_date,
       CASE WHEN s.tutor_id IS NULL THEN 'null_tutor' ELSE 'unknown_tutor' END AS reason
FROM sessions s LEFT JOIN tutors t ON t.id = s.tutor_id
WHERE t.id IS NULL
