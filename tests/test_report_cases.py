"""Hand-computed cases for the reports, built from small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from markbook.functions.columns import normalized_score
from markbook.operators.extracts import tutor_sessions
from markbook.operators.filters import Filters
from markbook.plans import reports as R
from markbook.sources.schemas import TABLE_SCHEMAS
from markbook.sources.tables import Tables

D = dt.datetime


def _rows(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _tutor_tables(spark, sessions, tutors, programs):
    return Tables.from_frames(spark, sessions=_rows(spark, "sessions", sessions),
                              tutors=_rows(spark, "tutors", tutors),
                              programs=_rows(spark, "programs", programs))


@pytest.fixture
def tutor_fixture(spark):
    # tutors, programs and sessions made up for these tests
    tutors = [dict(id=41, first_name="Mina", last_name="Okafor"),
              dict(id=58, first_name="Jorge", last_name="Lind")]
    programs = [dict(id=3, program_name="Evening Algebra"), dict(id=8, program_name="Robotics Club")]
    sessions = [
        dict(id=7001, tutor_id=41, location_id=1, program_id=3, student_count=4,
             session_date=D(2024, 11, 12, 16, 15), duration=50, notes="bring rulers", start_time="16:15",
             substitute=True),
        dict(id=7002, tutor_id=41, location_id=1, program_id=3, student_count=7,
             session_date=D(2024, 11, 14, 15), duration=75, notes=None, start_time="3 PM",
             substitute=None),
        dict(id=7003, tutor_id=58, location_id=1, program_id=8, student_count=6,
             session_date=D(2024, 11, 12, 17), duration=40, notes="quiz, part 2", start_time="17:00",
             substitute=False),
    ]
    return _tutor_tables(spark, sessions, tutors, programs)


def test_tutor_log_headers_and_rows(tutor_fixture):
    log = R.tutor_session_log(tutor_fixture, Filters(location_id=1))
    assert log.columns == ["Tutor id", "First name", "Last name", "Session id", "Student count",
                           "Session date", "Duration", "Notes", "Program name", "Start time",
                           "Substitute"]
    assert log.count() == 3


def test_missing_columns_are_delivered_empty(tutor_fixture):
    extract = tutor_sessions(tutor_fixture, Filters(location_id=1)).drop("notes", "duration")
    log = R.tutor_session_log_from(extract)
    assert dict(log.dtypes)["Duration"] == "bigint" and len(log.columns) == 11
    assert log.where("Notes is null and Duration is null and `Student count` > 0").count() == 3


def test_tutor_summary_totals_flag_and_grid(tutor_fixture):
    wide = R.tutor_attendance_summary(tutor_fixture, Filters(location_id=1)).wide()
    rows = {r["tutor_id"]: r.asDict() for r in wide.collect()}
    assert rows[41] == {"first_name": "Mina", "last_name": "Okafor", "tutor_id": 41,
                        "program_name": "Evening Algebra", "total_students": 11, "substitute_flag": "Yes",
                        "sessions": 2, "2024-11-12": "P", "2024-11-13": "N", "2024-11-14": "P"}
    assert rows[58]["total_students"] == 6 and rows[58]["substitute_flag"] == "No"
    assert (rows[58]["2024-11-12"], rows[58]["2024-11-14"]) == ("P", "N")


def test_tutor_request_without_filter_selects_nothing(tutor_fixture):
    assert R.tutor_session_log(tutor_fixture, Filters()).count() == 0


def test_empty_tables_give_no_report(spark):
    empty = Tables.from_frames(spark)
    assert R.tutor_attendance_summary(empty, Filters(location_id=1)).long().count() == 0
    assert R.student_attendance_summary(empty).long().count() == 0
    assert R.assessment_log(empty).count() == 0


def test_tutor_grid_spans_gap_days_and_ignores_program(spark):
    # sessions on the 1st and 4th only, one without a program: the grid has 4 days and
    # covers that session; a session with an unknown tutor widens the calendar only
    tutors = [dict(id=1, first_name="Mina", last_name="Okafor")]
    programs = [dict(id=10, program_name="A"), dict(id=20, program_name="B")]
    sessions = [dict(id=1, tutor_id=1, location_id=1, program_id=10, session_date=D(2024, 11, 1, 9)),
                dict(id=2, tutor_id=1, location_id=1, program_id=20, session_date=D(2024, 11, 4, 9)),
                dict(id=3, tutor_id=1, location_id=1, program_id=None,
                     session_date=D(2024, 11, 4, 15)),
                dict(id=4, tutor_id=77, location_id=1, program_id=10,
                     session_date=D(2024, 10, 30, 9))]
    grid = R.tutor_attendance_summary(_tutor_tables(spark, sessions, tutors, programs),
                                      Filters(location_id=1))
    wide = {r["program_name"]: r.asDict() for r in grid.wide().collect()}
    assert set(wide) == {"A", "B"}
    for row in wide.values():
        assert [row[d] for d in ("2024-10-30", "2024-10-31", "2024-11-01", "2024-11-02",
                                 "2024-11-03", "2024-11-04")] == ["N", "N", "P", "N", "N", "P ,P"]
    assert wide["A"]["total_students"] == 0 and wide["A"]["substitute_flag"] == "No"


@pytest.fixture
def student_fixture(spark):
    # made-up students, one subject in two programs, marks at two times of one day
    students = [dict(id=1, first_name="Mina", last_name="Okafor"),
                dict(id=2, first_name="Jorge", last_name="Lind")]
    subjects = [dict(id=5, title="Math")]
    programs = [dict(id=10, program_name="P1"), dict(id=20, program_name="P2")]
    sessions = [dict(id=900, location_id=1, program_id=10, session_date=D(2024, 11, 1, 14)),
                dict(id=901, location_id=1, program_id=10, session_date=D(2024, 11, 1, 9)),
                dict(id=902, location_id=1, program_id=20, session_date=D(2024, 11, 3, 9)),
                dict(id=903, location_id=1, program_id=10, session_date=None)]
    marks = [dict(id=1, student_id=1, session_id=900, subject_id=5, absent=True, duration=None),
             dict(id=2, student_id=1, session_id=901, subject_id=5, absent=False, duration=60),
             dict(id=2, student_id=1, session_id=901, subject_id=5, absent=False, duration=60),
             dict(id=3, student_id=1, session_id=902, subject_id=5, absent=None, duration=30),
             dict(id=4, student_id=2, session_id=902, subject_id=None, absent=False, duration=10),
             dict(id=5, student_id=2, session_id=903, subject_id=99, absent=False, duration=5),
             dict(id=6, student_id=1, session_id=903, subject_id=5, absent=True, duration=5)]
    return Tables.from_frames(
        spark, students=_rows(spark, "students", students),
        subjects=_rows(spark, "subjects", subjects), programs=_rows(spark, "programs", programs),
        sessions=_rows(spark, "sessions", sessions),
        session_students=_rows(spark, "session_students", marks))


def test_student_log_marks_and_attendance_row_ids(student_fixture):
    log = {r["session_id"]: r for r in R.student_session_log(student_fixture).collect()}
    assert set(log) == {1, 2, 3, 4, 5, 6}                 # copies of id 2 counted once
    assert log[1]["present"] == "A" and log[2]["present"] == "P" and log[3]["present"] == "P"
    assert log[4]["subject"] == "NA" and log[5]["subject"] is None
    assert log[1]["session_date"] == dt.date(2024, 11, 1)


def test_student_summary_cells_totals_and_fill(student_fixture):
    grid = R.student_attendance_summary(student_fixture, Filters(location_id=1))
    rows = {(r["id"], r["program_name"]): r.asDict() for r in grid.wide().collect()}
    p1 = rows[(1, "P1")]
    assert p1["2024-11-01"] == "P ,A"                      # 09:00 present, 14:00 absent
    assert (p1["2024-11-02"], p1["2024-11-03"]) == ("A", "A")
    assert (p1["duration_total"], p1["absent_count"], p1["present_count"]) == (65, 2, 3)
    p2 = rows[(1, "P2")]
    assert (p2["2024-11-03"], p2["absent_count"], p2["present_count"]) == ("P", 0, 1)
    assert rows[(2, "P2")]["subject"] == "NA"
    assert (2, "P1") not in rows                           # unknown subject: null key


def test_cross_program_pairs_every_program_grid(student_fixture):
    plain = R.student_attendance_summary(student_fixture, Filters(location_id=1)).long()
    cross = R.student_attendance_summary(student_fixture, Filters(location_id=1),
                                         cross_program=True).long()
    mina = cross.where((F.col("id") == 1) & (F.col("day") == dt.date(2024, 11, 1)))
    assert mina.count() == 4                                # 2 programs x 2 grids
    same = cross.where(F.col("program_name") == F.col("grid_program_name")).drop(
        "grid_program_name")
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, plain.collect()))


@pytest.mark.parametrize("score,max_score,expected", [
    (1.0, 32.0, 3.12), (1.0, 3.0, 33.33), (12.0, 10.0, 120.0), (5.0, 0.0, None),
    (None, 10.0, None), (27.0, 36.0, 75.0), (11.0, 16.0, 68.75), (4.5, 12.0, 37.5)])
def test_normalized_score_rounding(spark, score, max_score, expected):
    df = spark.createDataFrame([(score, max_score)], "s double, m double")
    assert df.select(normalized_score("s", "m")).first()[0] == expected


def test_request_dates_and_subject_wildcard():
    f = Filters.from_request(date="2024-11-01T23:00:00-07:00", date_end="0001-01-01T00:00:00Z",
                             subject_id="all", location_id="0", program_id=" 3 ")
    assert f.date_from == dt.date(2024, 11, 1) and f.date_to is None
    assert f.subject_id is None and f.location_id is None and f.program_id == 3
    only_end = Filters.from_request(date="0001-01-01T00:00:00Z", date_end="2025-01-01T00:00:00Z")
    assert only_end.date_from is None and only_end.date_to is None and not only_end.is_scoped()
    with pytest.raises(ValueError):
        Filters.from_request(location_id="x")


def test_date_window_keeps_both_ends(spark, tutor_fixture):
    last = dt.date(2024, 11, 14)
    f = Filters(location_id=1, date_from=last, date_to=last)
    assert [r["Session id"] for r in R.tutor_session_log(tutor_fixture, f).collect()] == [7002]
    reversed_window = Filters(location_id=1, date_from=last, date_to=dt.date(2024, 11, 12))
    assert R.tutor_session_log(tutor_fixture, reversed_window).count() == 0


def test_calendars_of_any_length_are_widened(spark):
    tutors = [dict(id=41, first_name="Mina", last_name="Okafor")]
    programs = [dict(id=3, program_name="Evening Algebra")]
    sessions = [dict(id=i, tutor_id=41, location_id=1, program_id=3, session_date=day)
                for i, day in enumerate([D(2013, 3, 4), D(2024, 3, 4)])]
    grid = R.tutor_attendance_summary(_tutor_tables(spark, sessions, tutors, programs), Filters(location_id=1))
    assert len(grid.wide().columns) == 7 + 4019
