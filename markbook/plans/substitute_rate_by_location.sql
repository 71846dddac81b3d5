-- Per location: sessions, substitute sessions, unknown flags, substitute share of known flags.
SELECT location_id, count(*) AS sessions, count(*) FILTER (WHERE substitute) AS substitute_sessions,
       count(*) FILTER (WHERE substitute IS NULL) AS substitute_unknown,
       CASE WHEN count(substitute) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE substitute))::DOUBLE / count(substitute) END
         AS substitute_rate
FROM sessions GROUP BY 1
