-- Per location and session day: sessions and minutes (nulls as 0).
SELECT location_id, CAST(session_date AS DATE) AS day, count(*) AS sessions,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS minutes
FROM sessions WHERE session_date IS NOT NULL GROUP BY 1, 2
