"""A served batch equals its requests run one at a time."""

import os

import pytest
from pyspark.sql import functions as F

from markbook.operators.filters import Filters
from markbook.plans import reports as R
from markbook.plans import serving as SV
from markbook.plans.requests import routed_requests
from markbook.sources.csv_export import write_grid_csv, write_report_csv
from markbook.sources.tables import Tables

ORDERED = {"tutor_attendance_summary", "student_attendance_summary", "assessments_by_student"}


def _read(path):
    path = path[len("file:"):] if path.startswith("file:") else path
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def _single_report_file(tables, request, root):
    f = Filters(location_id=request["location_id"], program_id=request["program_id"],
                semester_id=request["semester_id"], subject_id=request["subject_id"],
                subject_all=request["subject_all"], date_from=request["date_from"],
                date_to=request["date_to"])
    name, key = request["report"], "single.csv"
    if name == "tutor_attendance_summary":
        grid = R.tutor_attendance_summary(tables, f)
        return write_grid_csv(grid, root, key, headers=R.TUTOR_SUMMARY_HEADERS), grid.rows.count()
    if name == "student_attendance_summary":
        grid = R.student_attendance_summary(tables, f)
        return write_grid_csv(grid, root, key), grid.rows.count()
    report = {"tutor_session_log": lambda: R.tutor_session_log(tables, f),
              "student_session_log": lambda: R.student_session_log(tables, f),
              "assessment_log": lambda: R.assessment_log(tables, f),
              "assessments_by_student": lambda: R.assessments_by_student(tables, f)}[name]()
    order = SV.FILE_ORDER[name]
    return write_report_csv(report, root, key, order_by=order), report.count()


@pytest.fixture(scope="module")
def served(spark, sf_small, tmp_path_factory):
    tables = Tables.load(spark, sf_small)
    root = str(tmp_path_factory.mktemp("batch"))
    return tables, root, SV.serve_batch(tables, root)


def test_one_outcome_per_message(served):
    tables, _, result = served
    n_messages = tables.report_requests.select("message_id").distinct().count()
    outcomes = result.outcomes
    assert outcomes.count() == n_messages
    assert outcomes.select("message_id").distinct().count() == n_messages
    assert {r[0] for r in outcomes.select("outcome").distinct().collect()} <= {
        "WRITTEN", "NO_FILE", "NO_DATA", "INVALID", "FAILED"}


def test_written_files_equal_single_requests(served, tmp_path):
    tables, root, result = served
    outcomes = {r["message_id"]: r for r in result.outcomes.collect()}
    requests = {r["message_id"]: r for r in routed_requests(tables.report_requests).collect()}
    winners = {r["message_id"] for r in SV.file_winners(
        result.outcomes.join(tables.report_requests.groupBy("message_id").agg(
            F.min("received_at").alias("received_at")), "message_id")).collect()}
    checked = 0
    for mid, out in sorted(outcomes.items()):
        if out["outcome"] != "WRITTEN":
            continue
        req = requests[mid]
        path, n_rows = _single_report_file(tables, req, str(tmp_path / str(mid)))
        assert out["report_rows"] == n_rows, mid
        if mid in winners:
            got = _read(os.path.join(root, "reports", out["s3_output_key"]))
            want = _read(path)
            if req["report"] in ORDERED:
                assert got == want, mid
            else:
                assert got.split("\n", 1)[0] == want.split("\n", 1)[0]
                assert sorted(got.splitlines()) == sorted(want.splitlines()), mid
            checked += 1
    assert checked > 0


def test_ledger_settles_written_and_no_file_keys_only(served):
    tables, _, result = served
    settled = {r["s3_output_key"] for r in result.outcomes.collect()
               if r["outcome"] in ("WRITTEN", "NO_FILE") and r["s3_output_key"] is not None}
    before = tables.organization_report.collect()
    after = result.ledger.collect()
    assert len(before) == len(after)
    from collections import Counter
    expected = Counter((r["s3_output_key"], "DONE", 0) if r["s3_output_key"] in settled
                       else (r["s3_output_key"], r["status"], r["retry_count"]) for r in before)
    assert Counter(tuple(r) for r in after) == expected


def test_quarantine_holds_invalid_messages(served):
    _, _, result = served
    invalid = {r["message_id"] for r in result.outcomes.where(F.col("outcome") == "INVALID").collect()}
    assert {r["message_id"] for r in result.quarantine.collect()} == invalid
