-- The three most experienced free tutors for each session without a known one.
WITH spans AS (
    SELECT *, CASE WHEN timed THEN session_date ELSE session_date::DATE::TIMESTAMP END AS starts,
           CASE WHEN timed THEN session_date + to_minutes(duration) ELSE session_date::DATE + INTERVAL 1 DAY END AS ends
    FROM (SELECT *, session_date::TIME <> TIME '00:00:00' AND coalesce(duration, 0) > 0 AS timed
          FROM sessions WHERE session_date IS NOT NULL)
), experience AS (
    SELECT location_id, subject_id, tutor_id, count(*) AS taught
    FROM sessions WHERE tutor_id IN (SELECT id FROM tutors WHERE id IS NOT NULL) AND subject_id IS NOT NULL GROUP BY ALL
), open_ones AS (
    SELECT DISTINCT s.id, s.location_id, s.subject_id, s.starts, s.ends
    FROM spans s LEFT JOIN tutors t ON t.id = s.tutor_id WHERE t.id IS NULL AND s.subject_id IS NOT NULL
)
SELECT o.id AS session_id,
       (row_number() OVER (PARTITION BY o.id, o.location_id, o.subject_id, o.starts, o.ends ORDER BY e.taught DESC, e.tutor_id))::INTEGER AS candidate_rank,
       e.tutor_id, e.taught
FROM open_ones o JOIN experience e ON e.location_id = o.location_id AND e.subject_id = o.subject_id
WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.tutor_id = e.tutor_id AND b.starts < o.ends AND o.starts < b.ends)
QUALIFY candidate_rank <= 3
