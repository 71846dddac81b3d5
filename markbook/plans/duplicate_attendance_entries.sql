-- Student-session pairs marked under two or more ids, and whether their marks disagree.
SELECT student_id, session_id, count(*) AS entries, list_sort(list(id)) AS ids,
       count(DISTINCT coalesce(CAST(absent AS VARCHAR), 'null')) > 1 AS absent_values_differ
FROM (SELECT DISTINCT * FROM session_students)
GROUP BY 1, 2 HAVING count(*) >= 2
