"""Reports that lack newer rows, against a plain comparison of requests with all rows."""

import duckdb

from markbook.plans import serving as SV
from markbook.sources.tables import Tables
from tests.compare import assert_same_rows

EXPECTED = """
WITH facts AS (
    SELECT 'tutor' AS kind, location_id, program_id, semester_id, subject_id, session_date::DATE AS day FROM sessions
    UNION ALL
    SELECT 'student', s.location_id, s.program_id, s.semester_id, a.subject_id, s.session_date::DATE
    FROM (SELECT DISTINCT ON (id) * FROM session_students) a JOIN students st ON st.id = a.student_id
    JOIN sessions s ON s.id = a.session_id
    UNION ALL
    SELECT 'result', s.location_id, s.program_id, s.semester_id, r.subject_id, s.session_date::DATE
    FROM (SELECT DISTINCT * FROM assessments_students) r JOIN students st ON st.id = r.student_id
    JOIN sessions s ON s.id = r.session_id
), standing AS (
    SELECT *, CASE WHEN report LIKE 'assess%' THEN 'result' ELSE entity END AS kind
    FROM read_parquet('{outcomes}/*.parquet') WHERE outcome = 'WRITTEN'
    QUALIFY row_number() OVER (PARTITION BY s3_output_key ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT s3_output_key, message_id, report, received_at, count(*) AS newer_rows, max(day) AS newest_day
FROM standing q JOIN facts f ON f.kind = q.kind AND f.day > q.received_at::DATE
 AND (q.location_id IS NULL OR q.location_id = f.location_id) AND (q.program_id IS NULL OR q.program_id = f.program_id)
 AND (q.semester_id IS NULL OR q.semester_id = f.semester_id)
 AND (q.subject_id IS NULL OR q.subject_id = f.subject_id OR (q.subject_all AND q.kind = 'student'))
 AND (q.date_from IS NULL OR f.day >= q.date_from) AND (q.date_to IS NULL OR f.day <= q.date_to)
GROUP BY ALL
"""


def test_newer_rows_match_a_plain_comparison(spark, sf_small, tmp_path):
    stale = SV.stale_reports(Tables.load(spark, sf_small), SV.stored_in(str(tmp_path)))
    outcomes = f"{tmp_path}/_work/outcomes_with_arrival"
    assert assert_same_rows(stale, sf_small, EXPECTED.format(outcomes=outcomes)) > 5
    late = duckdb.sql(f"SELECT message_id FROM read_parquet('{outcomes}/*.parquet') WHERE date_to <= received_at::DATE").fetchall()
    assert late and not {r[0] for r in stale.select("message_id").collect()} & {r[0] for r in late}
