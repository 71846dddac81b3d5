-- Each start against all sessions that run at that moment.
WITH typed AS (
    SELECT *, regexp_extract(upper(start_time), '^\s*([0-9]{1,2})[:.]([0-9]{2})(:([0-9]{2}))?\s*(AM|PM)?\s*$',
                             ['h', 'm', 'colon', 's', 'half']) AS t
    FROM sessions WHERE session_date IS NOT NULL AND duration > 0
), clock AS (
    SELECT *, TRY_CAST(t.h AS INT) AS h, TRY_CAST(t.m AS INT) AS m, coalesce(TRY_CAST(t.s AS INT), 0) AS s FROM typed
), held AS (
    SELECT location_id, duration, coalesce(student_count, 0) AS students,
           CASE WHEN session_date <> session_date::DATE THEN session_date
                WHEN m < 60 AND s < 60 AND ((t.half = '' AND h < 24) OR (t.half <> '' AND h BETWEEN 1 AND 12))
                THEN session_date + to_seconds(s + 60 * m + 3600 * CASE t.half WHEN '' THEN h WHEN 'AM' THEN h % 12 ELSE h % 12 + 12 END)
           END AS starts
    FROM clock
), running AS (
    SELECT a.location_id, a.starts, count(*) AS sessions, sum(b.students) AS students
    FROM (SELECT DISTINCT location_id, starts FROM held WHERE starts IS NOT NULL) a
    JOIN held b ON a.location_id = b.location_id AND b.starts <= a.starts AND a.starts < b.starts + to_minutes(b.duration)
    GROUP BY ALL
)
SELECT location_id, starts::DATE AS day, max(sessions) AS peak_sessions,
       min_by(starts, (-sessions, starts)) AS peak_time, max(students)::BIGINT AS peak_students
FROM running GROUP BY ALL
