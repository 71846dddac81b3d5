-- Per location, every day from its first to its last session day with that day's sessions.
WITH d AS (SELECT location_id, CAST(session_date AS DATE) AS day, count(*) AS n
           FROM sessions WHERE session_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT location_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
cal AS (SELECT b.location_id, CAST(g.x AS DATE) AS day
        FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(x))
SELECT cal.location_id, cal.day, CAST(coalesce(d.n, 0) AS BIGINT) AS sessions
FROM cal LEFT JOIN d ON d.location_id = cal.location_id AND d.day = cal.day
