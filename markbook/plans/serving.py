"""Serving a batch of report requests.

A batch is served in set-based steps, so many requests share each pass over
the facts:

1. decode the request table, judge each message by its earliest delivery,
   route it to a report and count the rows its filters select;
2. classify each message (WRITTEN, NO_FILE, NO_DATA, INVALID) from these counts;
3. find the sessions that each request selects, and count the rows of grouped
   reports from the facts of these sessions; no report is built to count it;
4. build the reports whose file will stand -- for an output key named by several
   written requests, only the latest request's -- all at once, keyed by message
   id (each request has its own calendar);
5. publish the files, then write the quarantine table and, last, a new snapshot
   of the status ledger.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from markbook.operators.extracts import student_assessments, student_sessions, tutor_sessions
from markbook.operators.grid import DayGrid
from markbook.plans import reports as R
from markbook.plans.matching import (match_counts, newer_matches, result_dims, selected_rows, selected_sessions,
                                     student_session_dims, tutor_dims)
from markbook.plans.requests import (ASSESSMENT_REPORTS, decode_requests, deliveries, first_deliveries,
                                     route)
from markbook.sources.csv_export import (as_one_file, header_line, part_files, quote_field, remove_own_folder,
                                         render_line, render_value, replace_file)
from markbook.sources.ledger import update_report_status, write_ledger_snapshot
from markbook.sources.tables import Tables

GROUPED_REPORTS = ("tutor_attendance_summary", "student_attendance_summary")
OUTCOME_COLUMNS = ["message_id", "s3_output_key", "report", "outcome", "report_rows"]

# Files moved to their output keys at the same time.
PUBLISHED_AT_ONCE = 16

# Row order within each delivered file, per report.
FILE_ORDER = {
    "tutor_session_log": [],
    "tutor_attendance_summary": R.TUTOR_TOTAL_KEYS,
    "student_session_log": [],
    "student_attendance_summary": R.STUDENT_KEYS,
    "assessment_log": [],
    "assessments_by_student": ["id", "session_date", "session_id", "assessment_title", "score"],
}


def paired_rows(tables: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """The extract rows that ``requests`` (``message_id``, ``entity``, ``report``
    and filters) select, tagged with ``message_id`` and ``report``: per extract,
    ``tutor``, ``student`` and ``result`` rows."""
    of_result = F.col("report").isin(*ASSESSMENT_REPORTS)
    is_tutor = F.col("entity") == "tutor"
    chosen = selected_sessions(tables.sessions, requests, F.when(is_tutor, F.col("subject_id")))
    lifted = F.col("subject_all") & ~of_result
    subjects = requests.select("message_id", F.when(~is_tutor & ~lifted, F.col("subject_id")).alias("asked_subject"))

    def of(condition: Column, extract: DataFrame) -> DataFrame:
        which = requests.where(condition).select("message_id", "report")
        return selected_rows(extract, chosen.join(which.select("message_id"), "message_id", "left_semi"),
                             subjects).join(which, "message_id")

    return {"tutor": of(is_tutor, tutor_sessions(tables, with_dims=True)),
            "student": of(~is_tutor & ~of_result, student_sessions(tables, with_dims=True)),
            "result": of(of_result, student_assessments(tables, with_dims=True))}


def grouped_report_rows(rows: dict[str, DataFrame]) -> DataFrame:
    """Per message that asks for a grouped report: ``groups``, the rows that the
    report has. A group without any dated session has no grid and so no row."""
    dated = F.col("session_date").isNotNull()
    tutors = R.drop_null_keys(rows["tutor"].where(F.col("report") == "tutor_attendance_summary"), R.TUTOR_GRID_KEYS)
    programs = (tutors.groupBy("message_id", *R.TUTOR_GRID_KEYS, "program_name").agg(F.max(dated).alias("dated"))
                      .groupBy("message_id", *R.TUTOR_GRID_KEYS)
                      .agg(F.max("dated").alias("dated"), F.count("program_name").alias("programs")))
    students = R.drop_null_keys(rows["student"].where((F.col("report") == "student_attendance_summary") & dated),
                                R.STUDENT_KEYS).select("message_id", *R.STUDENT_KEYS).distinct()
    return (programs.where("dated").groupBy("message_id").agg(F.sum("programs").alias("groups"))
                    .unionByName(students.groupBy("message_id").agg(F.count(F.lit(1)).alias("groups"))))


@dataclass
class BuiltReport:
    """One report type built for many requests: its rows keyed by message id,
    how to render them as CSV lines, and the per-message headers."""

    name: str
    body: DataFrame      # message_id, order columns, value (one CSV line per report row)
    headers: DataFrame   # message_id, value (the header line)


def _log_report(name: str, report: DataFrame, key_col: str = "message_id") -> BuiltReport:
    cols = [c for c in report.columns if c != key_col]
    order = FILE_ORDER[name]
    body = report.select(key_col, *[F.col(f"`{c}`").alias(f"_o{i}")
                                    for i, c in enumerate(order)],
                         render_line(report, cols).alias("value"))
    headers = report.select(key_col).distinct().withColumn("value", F.lit(header_line(cols)))
    return BuiltReport(name, body, headers)


def grid_report(name: str, grid: DayGrid, display: dict[str, str] | None = None) -> BuiltReport:
    """CSV lines of a day grid split by one key column (``grid.by``), each key
    with its own calendar and header."""
    display = display or {}
    key_col = grid.by[0]
    rows = grid.rows_with_bounds()
    fixed = [render_value(F.col(c), rows.schema[c].dataType) for c in grid.columns]
    line = F.concat_ws(",", *fixed, F.array_join(grid.cells_in_order(quote_field), ","))
    body = rows.select(key_col, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(grid.order)],
                       line.alias("value"))
    fixed_header = header_line([display.get(c, c) for c in grid.columns])
    days = F.transform(F.sequence("first_day", "last_day"), lambda d: F.date_format(d, "yyyy-MM-dd"))
    headers = grid.bounds.select(key_col, F.concat_ws(",", F.lit(fixed_header),
                                                      F.array_join(days, ",")).alias("value"))
    return BuiltReport(name, body, headers)


def build_reports(tables: Tables, requests: DataFrame, materialize) -> list[BuiltReport]:
    """Every report that ``requests`` ask for, keyed by message id.

    ``materialize(df, name)`` stores the paired rows (the expensive join) so
    they are computed once and the lineage is cut.
    """
    by = ["message_id"]
    rows = {name: materialize(df, f"{name}_rows") for name, df in paired_rows(tables, requests).items()}

    def of(extract: str, report: str) -> DataFrame:
        return rows[extract].where(F.col("report") == report).drop("report")

    return [
        _log_report("tutor_session_log", R.tutor_session_log_from(of("tutor", "tutor_session_log"), by)),
        grid_report("tutor_attendance_summary", R.tutor_summary_grid_from(
            of("tutor", "tutor_attendance_summary"), by, store=lambda days: materialize(days, "tutor_days")),
            dict(R.TUTOR_SUMMARY_HEADERS)),
        _log_report("student_session_log", R.student_session_log_from(of("student", "student_session_log"), by)),
        grid_report("student_attendance_summary", R.student_summary_grid_from(
            of("student", "student_attendance_summary"), by, store=lambda days: materialize(days, "student_days"))),
        *[_log_report(name, R.assessment_log_from(of("result", name), by)) for name in ASSESSMENT_REPORTS]]


def stored_in(root: str):
    """A ``materialize(df, name)`` that writes to ``<root>/_work/<name>`` and reads back."""
    def materialize(df: DataFrame, name: str) -> DataFrame:
        path = f"{root.rstrip('/')}/_work/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    return materialize


def stage_report_lines(built: list[BuiltReport], staging: str, key_col: str = "message_id") -> dict[str, str]:
    """Write every built report's CSV lines as text, one folder per key value:
    header first, rows in order, in parts that follow each other. Tasks take
    ranges of lines, so a large report spans many, also where its rows have no
    order. Returns the text folder of each report type."""
    folders = {}
    for b in built:
        order = [c for c in b.body.columns if c.startswith("_o")]
        head = b.headers.select(key_col, F.lit(0).alias("_part"),
                                *[F.lit(None).alias(c) for c in order], "value")
        lines = head.unionByName(b.body.select(key_col, F.lit(1).alias("_part"), *order, "value"))
        folders[b.name] = f"{staging.rstrip('/')}/text/{b.name}"
        place = [key_col, "_part", *order, F.xxhash64("value")]
        (lines.repartitionByRange(*place)
              .sortWithinPartitions(*place)
              .select(key_col, "value")
              .write.partitionBy(key_col).text(folders[b.name]))
    return folders


def classify(tables: Tables, materialize) -> DataFrame:
    """Outcome of every message, judged by its earliest delivery: its decoded
    fields, ``report``, ``outcome`` and the counts of rows that it selects.

    No rows are paired with requests for it: whether a report has any row is
    known from these counts, for grouped ones from those of rows that they list.
    """
    first = first_deliveries(decode_requests(tables.report_requests))
    first = first.withColumn("report", F.when(F.col("valid"), route(
        F.col("entity"), F.col("data_type"), F.col("sort_key"))))
    first = materialize(first, "first_deliveries")
    counts = match_counts(tables, first.where(F.col("valid")))
    judged = materialize(first.join(counts.drop("entity"), "message_id", "left"), "judged")
    rows = (F.when(F.col("report").isin(*GROUPED_REPORTS), F.col("listed_rows"))
             .when(F.col("report").isin(*ASSESSMENT_REPORTS), F.col("result_rows"))
             .when(F.col("report").isNotNull(), F.col("session_rows")))
    return judged.withColumn("outcome", F.when(~F.col("valid"), F.lit("INVALID"))
                                         .when(F.col("session_rows") == 0, F.lit("NO_DATA"))
                                         .when(rows > 0, F.lit("WRITTEN"))
                                         .otherwise(F.lit("NO_FILE")))


def with_report_rows(tables: Tables, outcomes: DataFrame) -> DataFrame:
    """``outcomes`` as ``classify`` gives them, with ``report_rows`` instead of the
    counts: the rows of each written report. Logs have one for each extract row
    that a request selects; only grouped reports need their facts."""
    written = F.col("outcome") == "WRITTEN"
    grouped = outcomes.where(F.col("report").isin(*GROUPED_REPORTS) & written)
    counted = outcomes.join(grouped_report_rows(paired_rows(tables, grouped)), "message_id", "left")
    rows = (F.when(F.col("report").isin(*GROUPED_REPORTS), F.col("groups"))
             .when(F.col("report").isin(*ASSESSMENT_REPORTS), F.col("result_rows")).otherwise(F.col("session_rows")))
    return counted.withColumn("report_rows", F.when(written, rows).otherwise(F.lit(0)).cast("bigint")).drop(
        "groups", "session_rows", "result_rows", "listed_rows")


def file_winners(outcomes: DataFrame) -> DataFrame:
    """Per output key among written requests, the one whose file stands: the
    latest arrival, then the higher message id."""
    written = outcomes.where(F.col("outcome") == "WRITTEN")
    best = written.groupBy("s3_output_key").agg(
        F.max(F.struct("received_at", "message_id")).alias("_w"))
    return best.select("s3_output_key", F.col("_w.message_id").alias("message_id"))


def stale_reports(tables: Tables, materialize) -> DataFrame:
    """Files that stand after serving all requests and lack rows by now: those of
    session days after the day on which the request came."""
    outcomes = materialize(classify(tables, materialize), "outcomes_with_arrival")
    standing = (outcomes.join(file_winners(outcomes).select("message_id"), "message_id", "left_semi")
                        .withColumn("built_on", F.to_date("received_at")))
    is_tutor, of_result = F.col("entity") == "tutor", F.col("report").isin(*ASSESSMENT_REPORTS)
    subject = F.col("subject_id")
    newer = (newer_matches(standing.where(is_tutor), tutor_dims(tables), subject)
             .unionByName(newer_matches(standing.where(~is_tutor & ~of_result), student_session_dims(tables),
                                        F.when(~F.col("subject_all"), subject)))
             .unionByName(newer_matches(standing.where(of_result), result_dims(tables), subject)))
    return standing.join(newer, "message_id").select(
        "s3_output_key", "message_id", "report", "received_at", "newer_rows", "newest_day")


def publish_files(folders: dict[str, str], winners: DataFrame, root: str, *,
                  key_col: str = "message_id") -> tuple[int, list[str]]:
    """Move each winner's staged file to ``<root>/reports/<s3_output_key>``.

    ``winners`` holds ``key_col``, ``s3_output_key`` and ``report`` (the
    staged report type). Returns the number of files moved and the keys whose
    file could not be written (for example a name longer than the file system
    allows), which settle as FAILED.
    """
    spark = winners.sparkSession

    def moved(row: Row) -> bool:
        whole = as_one_file(spark, part_files(spark, f"{folders[row['report']]}/{key_col}={row[key_col]}"))
        try:
            replace_file(spark, whole, f"{root.rstrip('/')}/reports/{row['s3_output_key']}")
        except Py4JJavaError:
            return False
        return True

    rows = winners.where(F.col("report").isin(*folders)).select(key_col, "s3_output_key", "report").collect()
    with ThreadPoolExecutor(PUBLISHED_AT_ONCE) as pool:
        done = list(pool.map(moved, rows))
    return sum(done), [row["s3_output_key"] for row, ok in zip(rows, done) if not ok]


def write_report_files(built: list[BuiltReport], winners: DataFrame, root: str, *,
                       key_col: str = "message_id") -> tuple[int, list[str]]:
    """Stage and publish built reports: ``winners`` holds ``key_col`` and
    ``s3_output_key`` for the keys whose file should be written."""
    spark = winners.sparkSession
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    folders = stage_report_lines(built, staging, key_col)
    typed = None
    for b in built:
        t = b.headers.select(key_col).distinct().withColumn("report", F.lit(b.name))
        typed = t if typed is None else typed.unionByName(t)
    result = publish_files(folders, winners.join(typed, key_col), root, key_col=key_col)
    remove_own_folder(spark, staging)
    return result


def quarantine(tables: Tables, first: DataFrame | None = None) -> DataFrame:
    """Invalid messages with their earliest delivery time, delivery count and raw
    payload (``first``: already judged first deliveries, if at hand)."""
    if first is None:
        first = first_deliveries(decode_requests(tables.report_requests))
    first = first.where(~F.col("valid"))
    bodies = deliveries(tables.report_requests).select(
        "message_id", F.col("received_at").alias("_at"), "body")
    joined = first.join(bodies, (first.message_id == bodies.message_id)
                        & (first.received_at == bodies._at), "inner")
    return joined.select(first.message_id, "received_at", "deliveries", "body")


@dataclass
class BatchResult:
    outcomes: DataFrame
    ledger: DataFrame
    quarantine: DataFrame
    files: int
    ledger_path: str


def serve_batch(tables: Tables, root: str, reports_root: str | None = None) -> BatchResult:
    """Serve every request of the request table once, writing under ``root``
    the ``outcomes``, ``quarantine`` and ``ledger`` tables, and the report files
    at ``<reports_root>/reports/<key>`` (``reports_root`` defaults to ``root``).
    The ledger snapshot is written after every file exists."""
    spark = tables.spark
    root = root.rstrip("/")
    reports_root = (reports_root or root).rstrip("/")
    materialize = stored_in(root)
    outcomes = materialize(with_report_rows(tables, classify(tables, materialize)), "outcomes_with_arrival")
    winners = outcomes.join(file_winners(outcomes).select("message_id"), "message_id", "left_semi")
    folders = stage_report_lines(build_reports(tables, winners, materialize), f"{root}/_work/staged")
    files, failed = publish_files(folders, winners, reports_root)
    if failed:
        bad = spark.createDataFrame([(k,) for k in failed], "_failed_key string")
        outcomes = (outcomes.join(bad, outcomes.s3_output_key == bad._failed_key, "left")
                    .withColumn("_f", F.col("_failed_key").isNotNull()
                                & (F.col("outcome") == "WRITTEN"))
                    .select(*[F.when(F.col("_f"), F.lit("FAILED")).otherwise(F.col("outcome"))
                              .alias("outcome") if c == "outcome"
                              else F.when(F.col("_f"), F.lit(0).cast("bigint"))
                              .otherwise(F.col(c)).alias(c) if c == "report_rows"
                              else F.col(c) for c in outcomes.columns]))
    outcomes.select(*OUTCOME_COLUMNS).write.parquet(f"{root}/outcomes")
    first = spark.read.parquet(f"{root}/_work/first_deliveries")
    quarantine(tables, first).write.parquet(f"{root}/quarantine")
    ledger_path = write_ledger_snapshot(update_report_status(tables.organization_report, outcomes),
                                        f"{root}/ledger")
    remove_own_folder(spark, f"{root}/_work")
    return BatchResult(spark.read.parquet(f"{root}/outcomes"), spark.read.parquet(ledger_path),
                       spark.read.parquet(f"{root}/quarantine"), files, ledger_path)
