-- Tutor extract rows at location 1 whose session day lies in 2024-10-01 .. 2024-12-20.
SELECT ss.id AS session_id, ss.tutor_id, ss.session_date, ss.substitute, ss.student_count,
       ss.start_time, ss.duration, ss.notes, t.first_name, t.last_name, pg.program_name,
       pg.id AS program_id
FROM sessions ss
LEFT JOIN tutors t ON t.id = ss.tutor_id
LEFT JOIN programs pg ON pg.id = ss.program_id
WHERE ss.location_id = 1
  AND CAST(ss.session_date AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-12-20'
