"""Streaming jobs: final results, restarts and redeliveries."""

import datetime as dt
import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from markbook import jobs
from markbook.plans import serving as SV
from markbook.sources.schemas import TABLE_NAMES
from markbook.sources.tables import Tables
from markbook.streaming import requests as SR
from markbook.streaming import totals as ST
from tests.plain_json_requests import decode


def test_request_arrivals_match_python_counts(spark, sf_small):
    got = {(r["hour_start"], r["entity"]): (r["deliveries"], r["messages"])
           for r in jobs.request_arrivals_per_hour(spark, sf_small).collect()}
    rows = pq.read_table(os.path.join(sf_small, "report_requests.parquet")).to_pylist()
    deliveries, messages = {}, {}
    for r in {(r["message_id"], r["received_at"]): r for r in rows}.values():
        d = decode(r["body"])
        key = (r["received_at"].replace(minute=0, second=0, microsecond=0),
               d["entity"] if d else None)
        deliveries[key] = deliveries.get(key, 0) + 1
        messages.setdefault(key, set()).add(r["message_id"])
    assert got == {k: (deliveries[k], len(messages[k])) for k in deliveries}


def _tables_dir_with_growing_requests(src: str, dst: str) -> list:
    """A copy of the small tables whose request table is a folder of files that
    grows; returns the request rows in delivery order."""
    os.makedirs(dst)
    for name in TABLE_NAMES:
        if name != "report_requests":
            shutil.copy(os.path.join(src, f"{name}.parquet"), dst)
    os.makedirs(os.path.join(dst, "report_requests"))
    table = pq.read_table(os.path.join(src, "report_requests.parquet"))
    return table.sort_by("received_at")


def _add_file(table, dst: str, i: int) -> None:
    path = os.path.join(dst, "report_requests", f"part-{i:03d}.parquet")
    pq.write_table(table, path)
    mtime = dt.datetime(2030, 1, 1).timestamp() + i
    os.utime(path, (mtime, mtime))


def test_stream_restarts_and_equals_the_batch(spark, sf_small, tmp_path):
    tables_dir = str(tmp_path / "tables")
    table = _tables_dir_with_growing_requests(sf_small, tables_dir)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    work = str(tmp_path / "work")
    # first third arrives, the consumer runs and stops
    _add_file(table.slice(0, cuts[1]), tables_dir, 0)
    SR.serve_request_stream(spark, tables_dir, work, once=True)
    first = {r["message_id"] for r in SR.served_outcomes(spark, work).collect()}
    # the rest arrives in two files, plus a copy of an already served delivery
    _add_file(table.slice(cuts[1], cuts[2] - cuts[1]), tables_dir, 1)
    _add_file(table.slice(cuts[2], cuts[3] - cuts[2]), tables_dir, 2)
    _add_file(table.slice(0, 1), tables_dir, 3)
    SR.serve_request_stream(spark, tables_dir, work, once=True, max_files_per_trigger=1)
    # a restart with nothing new changes nothing
    SR.serve_request_stream(spark, tables_dir, work, once=True)
    streamed = SR.served_outcomes(spark, work)
    rows = streamed.collect()
    assert len(rows) == len({r["message_id"] for r in rows})
    assert first <= {r["message_id"] for r in rows}

    batch = SV.serve_batch(Tables.load(spark, sf_small), str(tmp_path / "batch"))
    assert Counter(tuple(r) for r in rows) == Counter(tuple(r) for r in batch.outcomes.collect())
    ledger = SR.served_ledger(spark, tables_dir, work)
    assert Counter(tuple(r) for r in ledger.collect()) == Counter(
        tuple(r) for r in batch.ledger.collect())


def _files(root) -> dict[str, bytes]:
    found = {}
    for folder, _, names in os.walk(os.path.join(root, "reports")):
        for name in names:
            if not name.startswith("."):
                path = os.path.join(folder, name)
                with open(path, "rb") as file:
                    found[os.path.relpath(path, root)] = file.read()
    return found


def test_the_consumer_can_stop_anywhere(spark, sf_small, tmp_path, monkeypatch):
    """It is stopped while reports are built, after files were moved, after the
    outcomes were written, and before the commit; then it runs through."""
    work, steps = str(tmp_path / "work"), [
        (SV, "stage_report_lines"), (SV, "quarantine"), (SV, "write_ledger_snapshot"), (SR, "write_batch_once")]

    def stop(*args, **options):
        raise RuntimeError("stopped by the test")

    for module, step in steps:
        with monkeypatch.context() as patch:
            patch.setattr(module, step, stop)
            with pytest.raises(StreamingQueryException):
                SR.serve_request_stream(spark, sf_small, work, once=True)
        assert SR.served_outcomes(spark, work).count() == 0
    SR.serve_request_stream(spark, sf_small, work, once=True)
    batch = SV.serve_batch(Tables.load(spark, sf_small), str(tmp_path / "batch"))
    for got, want in ((SR.served_outcomes(spark, work), batch.outcomes),
                      (SR.served_ledger(spark, sf_small, work), batch.ledger)):
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert _files(work) == _files(tmp_path / "batch") != {}


def test_old_outcomes_are_read_together(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(SR, "COMPACTED", 2)
    tables_dir, work = str(tmp_path / "tables"), str(tmp_path / "work")
    table = _tables_dir_with_growing_requests(sf_small, tables_dir).slice(0, 12)
    for i in range(3):
        _add_file(table.slice(4 * i, 4), tables_dir, i)
    SR.serve_request_stream(spark, tables_dir, work, once=True, max_files_per_trigger=1)
    ids = [r["message_id"] for r in SR.served_outcomes(spark, work).collect()]
    assert sorted(ids) == sorted(set(table["message_id"].to_pylist()))
    assert len(SR._commits(spark, work)) == 2


def test_session_day_counts_survive_a_restart(spark, sf_small, tmp_path):
    tables_dir = str(tmp_path / "tables")
    os.makedirs(os.path.join(tables_dir, "sessions"))
    table = pq.read_table(os.path.join(sf_small, "sessions.parquet"))
    work = str(tmp_path / "work")
    half = table.num_rows // 2
    pq.write_table(table.slice(half), os.path.join(tables_dir, "sessions", "a.parquet"))
    ST.session_day_counts(spark, tables_dir, work)
    pq.write_table(table.slice(0, half), os.path.join(tables_dir, "sessions", "b.parquet"))
    _, sink = ST.session_day_counts(spark, tables_dir, work)
    got = Counter(tuple(r) for r in ST.session_day_counts_result(spark, sink).collect())
    s = Tables.load(spark, sf_small).sessions.where(F.col("session_date").isNotNull())
    want = (s.groupBy("location_id", F.to_date("session_date").alias("day"))
             .agg(F.count(F.lit(1)), F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint")))
    assert got == Counter(tuple(r) for r in want.collect())


def test_attendance_totals_count_far_apart_copies_once(spark, sf_small, tmp_path):
    tables_dir = str(tmp_path / "tables")
    os.makedirs(os.path.join(tables_dir, "session_students"))
    shutil.copy(os.path.join(sf_small, "sessions.parquet"), tables_dir)
    table = pq.read_table(os.path.join(sf_small, "session_students.parquet"))
    work = str(tmp_path / "work")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(tables_dir, "session_students", "a.parquet"))
    ST.attendance_location_totals(spark, tables_dir, work)
    # the second half arrives after a stop, together with copies of the first half's rows
    pq.write_table(table.slice(half), os.path.join(tables_dir, "session_students", "b.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(tables_dir, "session_students", "c.parquet"))
    _, sinks = ST.attendance_location_totals(spark, tables_dir, work)
    got = Counter(tuple(r) for r in ST.attendance_location_totals_result(spark, sinks).collect())
    t = Tables.load(spark, sf_small)
    att = t.session_students.dropDuplicates(["id"])
    se = t.sessions.select(F.col("id").alias("_sid"), "location_id")
    rows = att.join(se, att.session_id == se._sid)
    want = rows.groupBy("location_id").agg(
        F.count(F.lit(1)), F.count_if(F.coalesce("absent", F.lit(False))),
        F.countDistinct("student_id"))
    assert got == Counter(tuple(r) for r in want.collect())
