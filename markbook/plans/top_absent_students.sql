-- The 100 known students with the most absences, ties to the smaller id.
WITH c AS (
  SELECT a.student_id, count(*) FILTER (WHERE a.absent) AS absences
  FROM (SELECT DISTINCT * FROM session_students) a
  WHERE a.student_id IN (SELECT id FROM students)
  GROUP BY 1 HAVING count(*) FILTER (WHERE a.absent) > 0),
r AS (SELECT CAST(row_number() OVER (ORDER BY absences DESC, student_id) AS INTEGER) AS position,
             student_id, absences FROM c)
SELECT r.position, r.student_id, s.first_name, s.last_name, r.absences
FROM r JOIN students s ON s.id = r.student_id
WHERE r.position <= 100
