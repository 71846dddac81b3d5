-- Per location and Monday-starting week: marks, absences, absence share of recorded marks.
SELECT s.location_id, CAST(date_trunc('week', s.session_date) AS DATE) AS week_start,
       count(*) AS marks, count(*) FILTER (WHERE a.absent) AS absences,
       CASE WHEN count(a.absent) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE a.absent))::DOUBLE / count(a.absent) END AS absence_rate
FROM (SELECT DISTINCT * FROM session_students) a JOIN sessions s ON s.id = a.session_id
WHERE s.session_date IS NOT NULL
GROUP BY 1, 2
