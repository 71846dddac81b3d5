"""CSV text of delivered reports."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from markbook import jobs
from markbook.operators.extracts import tutor_sessions
from markbook.operators.filters import Filters
from markbook.plans import reports as R
from markbook.sources.csv_export import (JOINED_AT_ONCE, concatenate, grid_records, join_files, render_line, stored_reports,
                                         write_grid_csv, write_report_csv)
from markbook.sources.tables import Tables


def _read(path: str) -> str:
    path = path[len("file:"):] if path.startswith("file:") else path
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def test_csv_bytes_match_pandas_text(spark, tmp_path):
    # made-up rows: commas, quotes, a line break, outer spaces, empty text and nulls
    rows = [(1, "a,b", True, 1.5, dt.date(2025, 9, 1), dt.datetime(2025, 9, 1, 10, 30)),
            (2, ' sp "q" ', False, None, None, None),
            (None, "line\nbreak", None, 90.0, dt.date(2025, 9, 2), dt.datetime(2025, 9, 2)),
            (3, "", True, 33.33, None, None)]
    df = spark.createDataFrame(
        rows, "n bigint, s string, b boolean, d double, day date, ts timestamp_ntz")
    path = write_report_csv(df, str(tmp_path), "x/y.csv", order_by=["n"])
    expected = pd.DataFrame({
        "n": pd.array([None, 1, 2, 3], dtype="Int64"),
        "s": ["line\nbreak", "a,b", ' sp "q" ', ""],
        "b": [None, True, False, True], "d": [90.0, 1.5, None, 33.33],
        "day": ["2025-09-02", "2025-09-01", None, None],
        "ts": ["2025-09-02 00:00:00", "2025-09-01 10:30:00", None, None]}).to_csv(index=False)
    assert _read(path) == expected


def test_rewriting_a_key_replaces_the_file(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "n bigint")
    write_report_csv(df, str(tmp_path), "k.csv")
    path = write_report_csv(df.selectExpr("n + 1 AS m"), str(tmp_path), "k.csv")
    assert _read(path) == "m\n2\n"
    assert [f for f in os.listdir(tmp_path / "reports") if not f.startswith(".")] == ["k.csv"]


def test_grid_csv_equals_widened_report(spark, sf_small, tmp_path):
    grid = R.student_attendance_summary(Tables.load(spark, sf_small), Filters(location_id=1))
    fast = write_grid_csv(grid, str(tmp_path / "a"), "g.csv")
    plain = write_report_csv(grid.wide(), str(tmp_path / "b"), "g.csv", order_by=grid.order)
    text = _read(fast)
    assert text == _read(plain)
    header = text.split("\n", 1)[0].split(",")
    days = header[len(grid.columns):]
    assert days == sorted(days) and len(days) == len(grid.days())


def test_records_are_those_of_the_file(spark, sf_small, tmp_path):
    tables = Tables.load(spark, sf_small)
    grid = R.student_attendance_summary(tables, Filters(location_id=1))
    text = _read(write_grid_csv(grid, str(tmp_path), "g.csv"))
    records = sorted(map(tuple, grid_records(grid, str(tmp_path / "records")).collect()))
    assert [n for n, _ in records] == list(range(len(records))) and len(records) > 100
    assert "".join(f"{record}\n" for _, record in records) == text
    none = R.student_attendance_summary(tables, Filters(location_id=-5))
    assert grid_records(none, str(tmp_path / "none")).count() == 0


def test_parts_concatenate_to_the_single_file(spark, sf_small, tmp_path):
    report = R.assessments_by_student(Tables.load(spark, sf_small))
    order = ["id", "session_date", "session_id", "assessment_title", "score"]
    single = _read(write_report_csv(report, str(tmp_path / "one"), "a.csv", order_by=order))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    saved = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the small sorted output in several parts
    try:
        folder = write_report_csv(report, str(tmp_path / "many"), "a.csv", order_by=order,
                                  single_file=False)
    finally:
        spark.conf.set(key, saved)
    folder = folder[len("file:"):] if folder.startswith("file:") else folder
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) > 1
    assert "".join(_read(os.path.join(folder, p)) for p in parts) == single


def test_export_holds_the_rows_of_all_locations(spark, sf_small):
    tables = Tables.load(spark, sf_small)
    lines = {r["report"]: r["lines"] for r in jobs.report_csv_export(spark, sf_small).collect()}
    sessions = tutor_sessions(tables)
    # a field may hold line breaks, which the file keeps
    log = R.tutor_session_log_from(sessions)
    log = log.select(F.explode(F.split(render_line(log), "\n")))
    assert lines == {name: 1 + rows.count() for name, rows in {
        "tutor_session_log": log,
        "tutor_attendance_summary": R.tutor_summary_grid_from(sessions).rows,
        "student_session_log": R.student_session_log(tables),
        "student_attendance_summary": R.student_attendance_summary(tables).rows,
        "assessment_log": R.assessment_log(tables),
        "assessments_by_student": R.assessments_by_student(tables)}.items()}


def test_stores_that_join_files_get_all_parts_in_order(spark):
    class Store:
        def __init__(self):
            self.calls = []

        def concat(self, target, parts):
            self.calls.append((target, [p.getName() for p in parts]))

    store, parts = Store(), [f"/staging/part-{i:05d}" for i in range(JOINED_AT_ONCE + 3)]
    concatenate(spark, store, "whole", parts)
    assert [target for target, _ in store.calls] == ["whole", "whole"]
    assert [f"/staging/{p}" for _, some in store.calls for p in some] == parts


def test_stored_reports_are_listed_with_their_sizes(spark, tmp_path):
    assert stored_reports(spark, str(tmp_path)).count() == 0
    df = spark.createDataFrame([("a\r\nb é",)], "n string")
    for key in ("x.csv", "deep/er/two words+%20é.csv"):
        write_report_csv(df, str(tmp_path), key)
    size = len('n\n"a\r\nb é"\n'.encode())
    assert {tuple(r) for r in stored_reports(spark, f"{tmp_path}/").collect()} == {
        ("x.csv", size), ("deep/er/two words+%20é.csv", size)}


def test_joined_parts_are_not_kept_beside_the_whole(spark, tmp_path):
    parts = []
    for name in ("part-0", "part-1"):
        (tmp_path / name).write_text(f"{name}\n")
        parts.append(str(tmp_path / name))
    join_files(spark, "head\n", parts, str(tmp_path / "whole"))
    assert (tmp_path / "whole").read_text() == "head\npart-0\npart-1\n"
    assert [f for f in os.listdir(tmp_path) if not f.startswith(".")] == ["whole"]


def test_long_form_is_sorted_before_it_is_laid_out(spark, sf_small):
    grid = R.student_attendance_summary(Tables.load(spark, sf_small), Filters(location_id=1))
    long = grid.long(in_order=True)
    plan = long._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Sort")  # the plan is printed from its last step on
    rows = [tuple(r) for r in long.collect()]
    key = [long.columns.index(c) for c in [*grid.order, "day"]]
    assert rows == sorted(rows, key=lambda r: [r[i] for i in key]) and len(rows) == grid.rows.count() * len(grid.days())
