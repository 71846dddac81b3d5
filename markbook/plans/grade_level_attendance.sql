-- Per grade level of known students: students, marks, absences, absence share.
SELECT st.grade_level, count(DISTINCT a.student_id) AS students, count(*) AS marks,
       count(*) FILTER (WHERE a.absent) AS absences,
       CASE WHEN count(a.absent) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE a.absent))::DOUBLE / count(a.absent) END AS absence_rate
FROM (SELECT DISTINCT * FROM session_students) a JOIN students st ON st.id = a.student_id
GROUP BY 1
