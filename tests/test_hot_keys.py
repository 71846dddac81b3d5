"""Reports stay whole and exact when one student holds a third of all rows."""

import datetime as dt
import random

import pytest

from markbook.operators.filters import Filters
from markbook.plans import reports as R
from markbook.plans import serving as SV
from markbook.sources.csv_export import part_files
from markbook.sources.schemas import TABLE_SCHEMAS
from markbook.sources.tables import Tables


def _df(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _made_up_tables(spark):
    # made-up data: student 1 (a shared account) holds a third of all attendance rows
    rng = random.Random(7)
    students = [dict(id=i, first_name=f"S{i}", last_name="X") for i in range(1, 41)]
    subjects = [dict(id=1, title="Math"), dict(id=2, title="Reading")]
    programs = [dict(id=1, program_name="A"), dict(id=2, program_name="B")]
    sessions, marks = [], []
    start = dt.datetime(2025, 1, 6, 9)
    for s in range(300):
        when = None if s % 97 == 0 else start + dt.timedelta(days=s % 40, hours=s % 5)
        sessions.append(dict(id=1000 + s, location_id=1, program_id=1 + s % 2, session_date=when))
    row_id = 1
    for s in range(300):
        for _ in range(3):
            student = 1 if rng.random() < 0.34 else rng.randint(2, 40)
            absent = [True, False, None][rng.randint(0, 2)]
            marks.append(dict(id=row_id, student_id=student, session_id=1000 + s,
                              subject_id=1 + s % 2, absent=absent, duration=rng.randint(0, 90)))
            row_id += 1
    return Tables.from_frames(spark, students=_df(spark, "students", students),
                              subjects=_df(spark, "subjects", subjects),
                              programs=_df(spark, "programs", programs),
                              sessions=_df(spark, "sessions", sessions),
                              session_students=_df(spark, "session_students", marks)), \
        students, subjects, programs, sessions, marks


def _expected(students, subjects, programs, sessions, marks):
    st = {s["id"]: s for s in students}
    sj = {s["id"]: s["title"] for s in subjects}
    pg = {p["id"]: p["program_name"] for p in programs}
    se = {s["id"]: s for s in sessions}
    groups = {}
    days = [se[m["session_id"]]["session_date"].date() for m in marks
            if se[m["session_id"]]["session_date"] is not None]
    lo, hi = min(days), max(days)
    for m in marks:
        s = se[m["session_id"]]
        key = (m["student_id"], st[m["student_id"]]["first_name"], "X", sj[m["subject_id"]],
               pg[s["program_id"]])
        groups.setdefault(key, []).append((s["session_date"], m["id"], m))
    out = set()
    for key, rows in groups.items():
        dated = [r for r in rows if r[0] is not None]
        if not dated:
            continue
        totals = (sum(r[2]["duration"] or 0 for r in rows), sum(1 for r in rows if r[2]["absent"]),
                  len(rows))
        cells = {}
        for ts, rid, m in sorted(dated, key=lambda r: (r[0], r[1])):
            cells.setdefault(ts.date(), []).append("A" if m["absent"] else "P")
        day = lo
        while day <= hi:
            out.add(key + totals + (day, " ,".join(cells[day]) if day in cells else "A"))
            day += dt.timedelta(days=1)
    return out


def test_hot_student_grid_is_exact_with_skew_splitting(spark):
    tables, *raw = _made_up_tables(spark)
    conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    saved = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        grid = R.student_attendance_summary(tables, Filters(location_id=1))
        got = {tuple(r) for r in grid.long().collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == _expected(*raw)


@pytest.mark.parametrize("ordered", [True, False])
def test_a_large_served_report_is_written_by_several_tasks(spark, tmp_path, ordered):
    sizes = {1: 5000, 2: 1, 3: 300, 4: 0}  # message -> rows of its report
    rows = [(key, (i * 7919) % n, f"row {(i * 7919) % n:05}") for key, n in sizes.items() for i in range(n)]
    body = spark.createDataFrame(rows, "message_id long, _o0 long, value string")
    built = SV.BuiltReport("log", body if ordered else body.drop("_o0"), spark.createDataFrame(
        [(key, f"header {key}") for key in sizes], "message_id long, value string"))
    winners = spark.createDataFrame([(key, f"of/{key}.csv") for key in sizes], "message_id long, s3_output_key string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would fit one task
    try:
        staged = SV.stage_report_lines([built], str(tmp_path / "staged"))["log"]
        assert len(part_files(spark, f"{staged}/message_id=1")) > 1
        assert SV.write_report_files([built], winners, str(tmp_path)) == (4, [])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for key, n in sizes.items():
        header, *lines = (tmp_path / f"reports/of/{key}.csv").read_text().splitlines()
        assert header == f"header {key}"
        assert (lines if ordered else sorted(lines)) == [f"row {i:05}" for i in range(n)]
