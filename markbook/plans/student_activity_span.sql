-- Per student id: marks, first and last session day, distinct days present.
SELECT a.student_id, count(*) AS marks, min(CAST(s.session_date AS DATE)) AS first_day,
       max(CAST(s.session_date AS DATE)) AS last_day,
       count(DISTINCT CASE WHEN a.absent IS NOT TRUE THEN CAST(s.session_date AS DATE) END)
         AS days_present
FROM (SELECT DISTINCT * FROM session_students) a JOIN sessions s ON s.id = a.session_id
GROUP BY 1
