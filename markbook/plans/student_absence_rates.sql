-- Per student id: marks, absences, unmarked rows and the absence share of marked rows.
SELECT student_id, count(*) AS marks, count(*) FILTER (WHERE absent) AS absences,
       count(*) FILTER (WHERE absent IS NULL) AS unmarked,
       CASE WHEN count(absent) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE absent))::DOUBLE / count(absent) END AS absence_rate
FROM (SELECT DISTINCT * FROM session_students) a
GROUP BY student_id
