"""Every route and every outcome of a request, on made-up tables and payloads."""

import datetime as dt
import json

import pytest

from markbook.plans import serving as SV
from markbook.plans.requests import latest_request_per_output_key, request_routing
from markbook.sources.schemas import TABLE_SCHEMAS
from markbook.sources.tables import Tables

UNSET = "0001-01-01T00:00:00Z"
TUTOR, SESSIONS, RESULTS = {"entity": "tutor"}, {"entity": "student", "data_type": "Sessions"}, {"entity": "student", "data_type": "Assessments"}
HERE, ALL = {"location_id": 1}, {"sort_key": "all"}
# message -> payload, the report that it asks for, its outcome and the report's rows
CASES = {
    1: (TUTOR | HERE | ALL, "tutor_session_log", "WRITTEN", 2),
    2: (TUTOR | HERE | {"sort_key": "group_tutors"}, "tutor_attendance_summary", "WRITTEN", 1),
    3: (SESSIONS | ALL, "student_session_log", "WRITTEN", 3),
    4: (SESSIONS | {"sort_key": "group_students"}, "student_attendance_summary", "WRITTEN", 1),
    5: (RESULTS | ALL, "assessment_log", "WRITTEN", 1),
    6: (RESULTS | {"sort_key": "group_students"}, "assessments_by_student", "WRITTEN", 1),
    7: (TUTOR | ALL, "tutor_session_log", "NO_DATA", 0),  # a tutor request needs a filter
    8: (TUTOR | HERE | {"sort_key": "by_name"}, None, "NO_FILE", 0),
    9: (TUTOR | {"location_id": 2, "sort_key": "group_tutors"}, "tutor_attendance_summary", "NO_FILE", 0),  # nobody known
    10: (RESULTS | ALL | {"subject": "all", "subject_id": 8}, "assessment_log", "NO_FILE", 0),  # marks, but no result
    11: (SESSIONS | ALL | {"date": "2025-02-05", "date_end": "2025-02-01"}, "student_session_log", "NO_DATA", 0),
    12: (SESSIONS | ALL | {"date": "2025-02-04", "date_end": "2025-02-04"}, "student_session_log", "WRITTEN", 1),
    13: (SESSIONS | ALL | {"date": "2025-02-04", "date_end": UNSET}, "student_session_log", "WRITTEN", 1),
    14: ({"entity": "parent"}, None, "INVALID", 0),
    15: (SESSIONS | {"sort_key": "group_students", "location_id": 2}, "student_attendance_summary", "NO_FILE", 0),  # undated
    16: (TUTOR | ALL | {"subject_id": 7}, "tutor_session_log", "WRITTEN", 1),
    17: (SESSIONS | ALL | {"subject_id": 8}, "student_session_log", "WRITTEN", 1),  # the mark's subject, not the session's
    18: (TUTOR | {"location_id": 3, "sort_key": "group_tutors"}, "tutor_attendance_summary", "WRITTEN", 1),  # see sessions 4 and 5
    19: (TUTOR | {"location_id": 4, "sort_key": "group_tutors"}, "tutor_attendance_summary", "NO_FILE", 0),  # of two tutors
}


def _frame(spark, table: str, *rows: dict):
    fields = TABLE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)


@pytest.fixture(scope="module")
def tables(spark):
    day = [dt.datetime(2025, 2, 3, 10), dt.datetime(2025, 2, 4, 10)]
    payloads = {i: {"date": UNSET, "date_end": UNSET, "s3_output_key": f"r/{i}.csv"} | case[0] for i, case in CASES.items()}
    payloads[16]["s3_output_key"] = "r/1.csv"  # arrives later, so its file stands
    requests = [{"message_id": i, "received_at": dt.datetime(2025, 3, 1, 0, i), "body": json.dumps(p).encode()}
                for i, p in payloads.items()]
    ledger = [{"s3_output_key": f"r/{i}.csv", "status": "PENDING", "retry_count": 2} for i in (1, 1, 3, 7, 8)]
    return Tables.from_frames(
        spark, programs=_frame(spark, "programs", {"id": 1, "program_name": "Evening"}),
        subjects=_frame(spark, "subjects", {"id": 7, "title": "Reading"}, {"id": 8, "title": "Maths"}),
        assessments=_frame(spark, "assessments", {"id": 1, "title": "Entry", "max_score": 50.0}),
        tutors=_frame(spark, "tutors", {"id": 1, "first_name": "Ada", "last_name": "Bell"},
                      {"id": 2, "first_name": "Eve", "last_name": "Fox"}),
        students=_frame(spark, "students", {"id": 5, "first_name": "Cy", "last_name": "Dee"}),
        sessions=_frame(
            spark, "sessions", {"id": 1, "tutor_id": 1, "location_id": 1, "program_id": 1, "subject_id": 7, "session_date": day[0]},
            {"id": 2, "tutor_id": 1, "location_id": 1, "program_id": 1, "subject_id": 8, "session_date": day[1]},
            {"id": 3, "location_id": 2, "program_id": 1},
            # the day is known of one session, and the program of the other
            {"id": 4, "tutor_id": 1, "location_id": 3, "session_date": day[0]}, {"id": 5, "tutor_id": 1, "location_id": 3, "program_id": 1},
            {"id": 6, "tutor_id": 1, "location_id": 4, "session_date": day[0]}, {"id": 7, "tutor_id": 2, "location_id": 4, "program_id": 1}),
        session_students=_frame(
            spark, "session_students", {"id": 1, "student_id": 5, "session_id": 1, "subject_id": 7},
            {"id": 1, "student_id": 5, "session_id": 1, "subject_id": 7}, {"id": 2, "student_id": 5, "session_id": 2, "subject_id": 7},
            {"id": 3, "student_id": 5, "session_id": 3, "subject_id": 8}),
        assessments_students=_frame(spark, "assessments_students",
                                    {"student_id": 5, "assessment_id": 1, "session_id": 1, "subject_id": 7, "score": 20.0}),
        report_requests=_frame(spark, "report_requests", *requests), organization_report=_frame(spark, "organization_report", *ledger))


def test_routes(tables):
    got = {r["message_id"]: r["report"] for r in request_routing(tables).collect()}
    assert got == {i: report for i, (_, report, outcome, _) in CASES.items() if outcome != "INVALID"}


def test_outcomes_need_no_pairs_of_requests_and_rows(tables, tmp_path, monkeypatch):
    monkeypatch.setattr(SV, "paired_rows", None)
    got = SV.classify(tables, SV.stored_in(str(tmp_path))).collect()
    assert {r["message_id"]: r["outcome"] for r in got} == {i: case[2] for i, case in CASES.items()}
