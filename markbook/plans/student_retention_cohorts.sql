-- Students by the month they started in, and how many of them attend in each month.
WITH active AS (
    SELECT DISTINCT a.student_id, date_trunc('month', s.session_date)::DATE AS month
    FROM session_students a JOIN students st ON st.id = a.student_id JOIN sessions s ON s.id = a.session_id
    WHERE a.absent IS NOT TRUE AND s.session_date IS NOT NULL
), cohorts AS (
    SELECT student_id, min(month) AS cohort_month FROM active GROUP BY ALL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT cohort_month, month, cohort_size, count(*) AS active_students, count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (student_id) JOIN sizes USING (cohort_month) GROUP BY ALL
