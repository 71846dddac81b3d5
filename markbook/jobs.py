"""Batch job entry points: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the operational tables from ``tables_dir`` (one Parquet file
per table) with their declared types, builds one report or analysis and
returns it as a DataFrame. Jobs whose output is a delivered artefact (a CSV
report, a materialized extract, a ledger snapshot) also write it, under a
fresh run folder of ``markbook.session.output_dir``.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators.extracts import student_assessments, student_sessions, tutor_sessions
from markbook.operators.filters import Filters
from markbook.plans import attendance as A
from markbook.plans import comparison as C
from markbook.plans import matching as MT
from markbook.plans import models as M
from markbook.plans import occupancy as O
from markbook.plans import quality as Q
from markbook.plans import release as RL
from markbook.plans import scores as S
from markbook.plans import reports as R
from markbook.plans import requests as RQ
from markbook.plans import serving as SV
from markbook.plans import staffing as SF
from markbook.plans import timelines as TL
from markbook.streaming import requests as SR
from markbook.streaming import totals as ST
from markbook.session import new_run_dir
from markbook.sources.snapshot import snapshot_tables
from markbook.sources.ledger import delivery_audit, open_entries
from markbook.sources.csv_export import (grid_records, remove_own_folder, stored_reports, write_grid_csv,
                                         write_report_csv)
from markbook.sources.tables import Tables

# Fixed parameters of the standing jobs below.
LOCATION_ONE = Filters(location_id=1)
FALL_TERM_WINDOW = Filters.from_request(location_id=1, date="2024-10-01T00:00:00Z",
                                        date_end="2024-12-20T23:00:00-07:00")
SPRING_FROM_MARCH = Filters.from_request(date="2025-03-01T00:00:00Z",
                                         date_end="0001-01-01T00:00:00Z")
SUBJECT_SEVEN = Filters.from_request(subject_id=7)
FORECAST_DAYS = (date(2025, 5, 1), date(2025, 6, 13))
PROGRAM_TWO_FALL = Filters.from_request(program_id=2, semester_id=9, subject_id="all")


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.load(spark, tables_dir)


def _materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh run folder and return it as read back."""
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _deliver(spark: SparkSession, job: str, report: DataFrame, key: str,
             order_by: tuple[str, ...] = ()) -> None:
    write_report_csv(report, new_run_dir(spark, job), key, order_by=order_by)


# -- lake snapshot ---------------------------------------------------------------------------

def source_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed copy of the ten operational tables, with rows read and written."""
    return snapshot_tables(_tables(spark, tables_dir), new_run_dir(spark, "source_snapshot"))


# -- extracts --------------------------------------------------------------------------------

def tutor_sessions_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session with its tutor's names and program, written for later reports."""
    return _materialize(spark, tutor_sessions(_tables(spark, tables_dir)), "tutor_sessions_extract")


def student_sessions_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attendance row with student, session time, subject label and program."""
    return _materialize(spark, student_sessions(_tables(spark, tables_dir)),
                        "student_sessions_extract")


def student_assessments_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct test result with student, test, session time and subject."""
    return _materialize(spark, student_assessments(_tables(spark, tables_dir)),
                        "student_assessments_extract")


def tutor_sessions_in_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tutor extract rows at location 1 from 2024-10-01 to 2024-12-20."""
    return tutor_sessions(_tables(spark, tables_dir), FALL_TERM_WINDOW)


def student_sessions_from_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student attendance extract rows on or after 2025-03-01."""
    return student_sessions(_tables(spark, tables_dir), SPRING_FROM_MARCH)


def student_attendance_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student attendance extract rows whose attendance subject is 7."""
    return student_sessions(_tables(spark, tables_dir), SUBJECT_SEVEN)


def student_assessments_in_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessment extract rows of program 2 in semester 9, any subject."""
    return student_assessments(_tables(spark, tables_dir), PROGRAM_TWO_FALL)


# -- reports ---------------------------------------------------------------------------------

def tutor_session_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tutor session log for location 1, delivered as CSV."""
    report = _materialize(spark, R.tutor_session_log(_tables(spark, tables_dir), LOCATION_ONE), "tutor_session_log")
    _deliver(spark, "tutor_session_log", report, "tutor_session_log.csv")
    return report


def tutor_attendance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped tutor report for location 1 (long form); the CSV is widened."""
    grid = R.tutor_attendance_summary(_tables(spark, tables_dir), LOCATION_ONE)
    write_grid_csv(grid, new_run_dir(spark, "tutor_attendance_summary"),
                   "tutor_attendance_summary.csv", headers=R.TUTOR_SUMMARY_HEADERS)
    return grid.long(in_order=True)


def tutor_program_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tutor and program over all sessions: students, substitute flag, sessions."""
    return R.tutor_program_totals(_tables(spark, tables_dir))


def student_session_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiltered student session log, delivered as CSV."""
    report = _materialize(spark, R.student_session_log(_tables(spark, tables_dir)), "student_session_log")
    _deliver(spark, "student_session_log", report, "student_session_log.csv")
    return report


def student_attendance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped student attendance report for location 1 (long form); the CSV is widened."""
    grid = R.student_attendance_summary(_tables(spark, tables_dir), LOCATION_ONE)
    write_grid_csv(grid, new_run_dir(spark, "student_attendance_summary"),
                   "student_attendance_summary.csv")
    return grid.long(in_order=True)


def student_attendance_summary_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file of the grouped student attendance report for location 1, record
    by record, with one column per calendar day; also delivered as CSV."""
    grid = R.student_attendance_summary(_tables(spark, tables_dir), LOCATION_ONE)
    folder = new_run_dir(spark, "student_attendance_summary_wide")
    if not grid.rows.isEmpty():
        write_grid_csv(grid, folder, "student_attendance_summary.csv")
    return grid_records(grid, f"{folder}/records")


def student_attendance_summary_cross_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped student rows at location 1 with every program's grid of the same
    student and subject, as the service originally delivered them."""
    grid = R.student_attendance_summary(_tables(spark, tables_dir), LOCATION_ONE,
                                        cross_program=True)
    return grid.long()


def student_subject_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student, subject and program: minutes, absences, marks and attended rows."""
    return R.student_subject_totals(_tables(spark, tables_dir))


def assessment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiltered assessment log with normalized scores, delivered as CSV."""
    report = _materialize(spark, R.assessment_log(_tables(spark, tables_dir)), "assessment_log")
    _deliver(spark, "assessment_log", report, "assessment_log.csv")
    return report


def assessments_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assessment log in ascending student id, delivered as CSV in that order."""
    report = R.assessments_by_student(_tables(spark, tables_dir))
    _deliver(spark, "assessments_by_student", report, "assessments_by_student.csv",
             order_by=("id", "session_date", "session_id", "assessment_title", "score"))
    return report


# -- attendance analytics --------------------------------------------------------------------

def student_absence_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: marks, absences, unmarked rows and absence share."""
    return A.student_absence_rates(_tables(spark, tables_dir))


def location_semester_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and semester: sessions, marks, absences, students."""
    return A.location_semester_attendance(_tables(spark, tables_dir))


def program_subject_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per program and subject: students, marks, first and last day."""
    return A.program_subject_enrollment(_tables(spark, tables_dir))


def top_absent_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred known students with the most absences."""
    return A.top_absent_students(_tables(spark, tables_dir))


def substitute_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: how often a substitute taught."""
    return A.substitute_rate_by_location(_tables(spark, tables_dir))


def tutor_monthly_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tutor and month: sessions, minutes, substitutes, students, locations."""
    return A.tutor_monthly_workload(_tables(spark, tables_dir))


def weekly_attendance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and week: marks, absences and absence share."""
    return A.weekly_attendance_trend(_tables(spark, tables_dir))


def daily_location_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and day: sessions, marks, absences, students."""
    return A.daily_location_attendance(_tables(spark, tables_dir))


def grade_level_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grade level: students, marks, absences and absence share."""
    return A.grade_level_attendance(_tables(spark, tables_dir))


def student_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: marks, first and last day, days present."""
    return A.student_activity_span(_tables(spark, tables_dir))


def tutor_student_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tutor and student: sessions together, attended, first and last day."""
    return A.tutor_student_pairs(_tables(spark, tables_dir))


def session_calendar_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and calendar day: sessions held, gaps as zero."""
    return A.session_calendar_by_location(_tables(spark, tables_dir))


def attendance_day_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student, subject, program and day: the day's marks in time order."""
    return A.attendance_day_marks(_tables(spark, tables_dir))


def absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: longest run of absences and the run still open."""
    return A.absence_streaks(_tables(spark, tables_dir))


def approx_distinct_students_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: estimated distinct students."""
    return A.approx_distinct_students_by_location(_tables(spark, tables_dir))


def approx_daily_active_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: estimated distinct students present."""
    return A.approx_daily_active_students(_tables(spark, tables_dir))


def co_attendance_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: the group of students linked through shared sessions."""
    return A.co_attendance_groups(_tables(spark, tables_dir))


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mark and result of each student in one timeline, with minutes and absences to date."""
    return TL.student_history(_tables(spark, tables_dir))


def tutoring_between_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance between one test day of a student in a subject and the next, beside both scores."""
    return TL.tutoring_between_tests(_tables(spark, tables_dir))


# -- staffing --------------------------------------------------------------------------------

def substitute_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session without a known tutor: the three most experienced tutors who are free."""
    folder = new_run_dir(spark, "substitute_candidates")
    return SF.substitute_candidates(_tables(spark, tables_dir), SV.stored_in(folder))


def session_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected sessions per location and day from 2025-05-01 to 2025-06-13."""
    return SF.session_demand_forecast(_tables(spark, tables_dir), *FORECAST_DAYS)


def tutor_identity_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tutors entered under several ids as one person, with their sessions added up."""
    return SF.tutor_identity_merge(_tables(spark, tables_dir))


# -- score analytics -------------------------------------------------------------------------

def normalized_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct result with its normalized percentage score."""
    return S.normalized_scores(_tables(spark, tables_dir))


def assessment_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test: results, scored results, mean/min/max normalized score."""
    return S.assessment_score_summary(_tables(spark, tables_dir))


def pre_post_score_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and subject: pre-test to post-test gain."""
    return S.pre_post_score_gain(_tables(spark, tables_dir))


def score_by_grade_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grade level and subject: mean normalized score."""
    return S.score_by_grade_level(_tables(spark, tables_dir))


def score_quantiles_by_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test: approximate median and 90th percentile."""
    return S.score_quantiles_by_assessment(_tables(spark, tables_dir))


def latest_score_per_student_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and subject: the latest result."""
    return S.latest_score_per_student_subject(_tables(spark, tables_dir))


def scores_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results that cannot be normalized or exceed the maximum."""
    return S.scores_out_of_range(_tables(spark, tables_dir))


def results_without_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results with no attendance row for that student and session."""
    return S.results_without_attendance(_tables(spark, tables_dir))


def score_by_location_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and subject: mean normalized score."""
    return S.score_by_location_subject(_tables(spark, tables_dir))


# -- data-quality checks ---------------------------------------------------------------------

def duplicate_attendance_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student-session pairs marked under several ids."""
    return Q.duplicate_attendance_entries(_tables(spark, tables_dir))


def orphan_attendance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance rows pointing at a missing student or session."""
    return Q.orphan_attendance_rows(_tables(spark, tables_dir))


def sessions_without_known_tutor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose tutor is missing or unknown."""
    return Q.sessions_without_known_tutor(_tables(spark, tables_dir))


def student_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose reported count differs from the marks."""
    return Q.student_count_reconciliation(_tables(spark, tables_dir))


def attendance_outside_timeframe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance outside a student's enrollment window."""
    return Q.attendance_outside_timeframe(_tables(spark, tables_dir))


def tutor_double_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tutors with two sessions starting at the same moment."""
    return Q.tutor_double_booking(_tables(spark, tables_dir))


def attendance_subject_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance rows whose subject differs from the session's."""
    return Q.attendance_subject_mismatch(_tables(spark, tables_dir))


def source_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and nulls of every column of every source table."""
    return Q.source_null_profile(_tables(spark, tables_dir))


def sessions_without_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with no attendance at all."""
    return Q.sessions_without_attendance(_tables(spark, tables_dir))


def tutor_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by several tutor ids, ignoring case and outer spaces."""
    return Q.tutor_name_collisions(_tables(spark, tables_dir))



# -- students and places compared -------------------------------------------------------------

def location_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and day: the most sessions and students there at one moment."""
    return O.location_peak_load(_tables(spark, tables_dir))


def student_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students by the month they started in, and how many still attend in each later one."""
    return A.student_retention_cohorts(_tables(spark, tables_dir))


def comparable_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's mean score freed from how hard their tests were; writes each test's ease."""
    tables = _tables(spark, tables_dir)
    return C.comparable_scores(tables, _materialize(spark, C.ease_of_tests(tables), "ease_of_tests"))


def research_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance and results per student, written without ids and with rare students' places withheld."""
    folder = new_run_dir(spark, "research_release")
    figures = SV.stored_in(folder)(RL.student_figures(_tables(spark, tables_dir)), "figures")
    RL.withheld(figures).write.parquet(f"{folder}/release")
    remove_own_folder(spark, f"{folder}/_work")
    return spark.read.parquet(f"{folder}/release")


# -- report requests ---------------------------------------------------------------------------

def request_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct delivery: typed request fields and a validity flag."""
    return RQ.request_decode(_tables(spark, tables_dir))


def request_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid message: the report it asks for."""
    return RQ.request_routing(_tables(spark, tables_dir))


def request_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid message: extract rows its filters select."""
    return MT.request_match_counts(_tables(spark, tables_dir))


def latest_request_per_output_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output key: the request whose file stands last."""
    return RQ.latest_request_per_output_key(_tables(spark, tables_dir))


def message_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: deliveries, copies, first and last delivery, payload bytes."""
    return RQ.message_delivery_summary(_tables(spark, tables_dir))


def request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be served, written to their own table."""
    return _materialize(spark, SV.quarantine(_tables(spark, tables_dir)), "request_quarantine")


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: WRITTEN, NO_FILE, NO_DATA or INVALID."""
    folder = new_run_dir(spark, "request_outcomes")
    return SV.classify(_tables(spark, tables_dir), SV.stored_in(folder)).select("message_id", "outcome")


def request_outcome_counts_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per location, report and outcome."""
    folder = new_run_dir(spark, "request_outcome_counts_by_location")
    outcomes = SV.classify(_tables(spark, tables_dir), SV.stored_in(folder))
    return outcomes.groupBy("location_id", "report", "outcome").agg(
        F.countDistinct("message_id").alias("requests"))


def report_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve every request: files, quarantine, outcomes and a new ledger snapshot."""
    return SV.serve_batch(_tables(spark, tables_dir),
                          new_run_dir(spark, "report_request_batch")).outcomes


def report_status_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status ledger after serving the request table."""
    return SV.serve_batch(_tables(spark, tables_dir),
                          new_run_dir(spark, "report_status_update")).ledger


def open_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows still open after serving the request table."""
    tables = _tables(spark, tables_dir)
    result = SV.serve_batch(tables, new_run_dir(spark, "open_ledger_entries"))
    valid = RQ.first_deliveries(RQ.decode_requests(tables.report_requests)).where(F.col("valid"))
    return open_entries(result.ledger, valid)


def report_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After serving the request table: each output key's ledger rows beside its file."""
    folder = new_run_dir(spark, "report_delivery_audit")
    served = SV.serve_batch(_tables(spark, tables_dir), folder)
    return delivery_audit(served.ledger, stored_reports(spark, folder))


def stale_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered reports that later sessions have made out of date, with the rows each lacks."""
    folder = new_run_dir(spark, "stale_reports")
    return SV.stale_reports(_tables(spark, tables_dir), SV.stored_in(folder))


# -- streams -----------------------------------------------------------------------------------

def report_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the request table as a stream until caught up; one row per served message."""
    work = new_run_dir(spark, "report_request_stream")
    SR.serve_request_stream(spark, tables_dir, work, once=True)
    return SR.served_outcomes(spark, work)


def session_day_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-location daily sessions and minutes, until caught up."""
    _, sink = ST.session_day_counts(spark, tables_dir, new_run_dir(spark, "session_day_counts_stream"))
    return ST.session_day_counts_result(spark, sink)


def attendance_stream_location_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-location attendance totals with copies counted once, until caught up."""
    _, sinks = ST.attendance_location_totals(
        spark, tables_dir, new_run_dir(spark, "attendance_stream_location_totals"))
    return ST.attendance_location_totals_result(spark, sinks)


def request_arrivals_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming request deliveries and messages per arrival hour and entity, until caught up."""
    _, sinks = ST.request_arrivals(spark, tables_dir, new_run_dir(spark, "request_arrivals_per_hour"))
    return ST.request_arrivals_result(spark, sinks)


# -- delivered files ---------------------------------------------------------------------------

def student_summaries_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped student report of every program (long form); one widened CSV per program."""
    grid = R.student_summaries_by_program(_tables(spark, tables_dir))
    keys = grid.rows.select("program_id").distinct().select(
        "program_id", F.format_string("programs/program-%d/student_attendance_summary.csv",
                                      F.col("program_id")).alias("s3_output_key"))
    SV.write_report_files([SV.grid_report("student_attendance_summary", grid)], keys,
                          new_run_dir(spark, "student_summaries_by_program"), key_col="program_id")
    return grid.long()


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver each of the six reports, unfiltered, as one CSV file at its output
    key, and describe the files as written: report, key, bytes, lines."""
    tables = _tables(spark, tables_dir)
    root = new_run_dir(spark, "report_csv_export")
    sessions = tutor_sessions(tables)  # a tutor request without a filter would select nothing
    tutor_grid = R.tutor_summary_grid_from(sessions)
    student_grid = R.student_attendance_summary(tables)
    written = [
        ("tutor_session_log", write_report_csv(R.tutor_session_log_from(sessions), root,
                                               "tutors/all.csv")),
        ("tutor_attendance_summary", write_grid_csv(
            tutor_grid, root, "tutors/group_tutors.csv",
            headers=R.TUTOR_SUMMARY_HEADERS)),
        ("student_session_log", write_report_csv(R.student_session_log(tables),
                                                 root, "students/all.csv")),
        ("student_attendance_summary", write_grid_csv(
            student_grid, root, "students/group_students.csv")),
        ("assessment_log", write_report_csv(R.assessment_log(tables), root,
                                            "assessments/all.csv")),
        ("assessments_by_student", write_report_csv(
            R.assessments_by_student(tables), root,
            "assessments/group_students.csv",
            order_by=tuple(SV.FILE_ORDER["assessments_by_student"]))),
    ]
    names = spark.createDataFrame([(report, path.split("/reports/", 1)[1], path) for report, path in written],
                                  "report string, s3_output_key string, path string")
    lines = [spark.read.option("lineSep", "\n").text(path).agg(F.count(F.lit(1)).alias("lines"))
                  .select(F.lit(path).alias("path"), "lines") for _, path in written]
    return (names.join(reduce(DataFrame.unionAll, lines), "path").join(stored_reports(spark, root), "s3_output_key")
                 .select("report", "s3_output_key", "bytes", "lines"))


# -- models --------------------------------------------------------------------------------------

def absence_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on attendance before 2025-05-01, save the model, score later rows."""
    return M.absence_risk_model(_tables(spark, tables_dir), new_run_dir(spark, "absence_risk_model"))


def score_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each student's next normalized score per subject with a saved model."""
    return M.score_forecast_model(_tables(spark, tables_dir),
                                  new_run_dir(spark, "score_forecast_model"))
