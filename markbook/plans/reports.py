"""The six reports the service delivers.

==========================  =======  ==============  ===============
report                      entity   data_type       sort_key
==========================  =======  ==============  ===============
tutor_session_log           tutor    any             all
tutor_attendance_summary    tutor    any             group_tutors
student_session_log         student  Sessions        all
student_attendance_summary  student  Sessions        group_students
assessment_log              student  Assessments     all
assessments_by_student      student  Assessments     group_students
==========================  =======  ==============  ===============

Each ``*_from`` builder takes an extract (optionally carrying extra ``by``
columns, such as a request id, so that many requests are built in one pass)
and returns a lazy DataFrame or a ``DayGrid``. The ``(tables, filters)``
forms build one report for one request.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.columns import (attendance_mark, normalized_score, session_day,
                                        substitute_flag, sum_or_zero)
from markbook.operators.extracts import (NO_FILTERS, student_assessments, student_sessions,
                                         tutor_sessions)
from markbook.operators.filters import Filters, drop_null_keys
from markbook.operators.grid import DayGrid, calendar_bounds, cells_map, joined_marks, repeated_mark
from markbook.session import new_run_dir
from markbook.sources.tables import Tables

# Display headers of the tutor session log, in report order (extract column -> header).
TUTOR_LOG_HEADERS = [
    ("tutor_id", "Tutor id"), ("first_name", "First name"), ("last_name", "Last name"),
    ("session_id", "Session id"), ("student_count", "Student count"),
    ("session_date", "Session date"), ("duration", "Duration"), ("notes", "Notes"),
    ("program_name", "Program name"), ("start_time", "Start time"), ("substitute", "Substitute"),
]
# Types of the columns above that aren't text.
TUTOR_LOG_TYPES = {"tutor_id": "bigint", "session_id": "bigint", "student_count": "bigint",
                   "session_date": "timestamp_ntz", "duration": "bigint", "substitute": "boolean"}
# Display headers of the grouped tutor report's key columns.
TUTOR_SUMMARY_HEADERS = [("first_name", "First name"), ("last_name", "Last name"),
                         ("tutor_id", "Tutor id"), ("program_name", "Program name")]

TUTOR_GRID_KEYS = ["first_name", "last_name", "tutor_id"]
TUTOR_TOTAL_KEYS = TUTOR_GRID_KEYS + ["program_name"]
TUTOR_TOTALS = ["total_students", "substitute_flag", "sessions"]
STUDENT_KEYS = ["id", "first_name", "last_name", "subject", "program_name"]
STUDENT_TOTALS = ["duration_total", "absent_count", "present_count"]
STUDENT_LOG_COLUMNS = ["id", "first_name", "last_name", "grade_level", "session_id", "absent",
                       "duration", "session_date", "timeframe", "timeframe_start",
                       "timeframe_end", "subject", "program_name", "present"]
ASSESSMENT_LOG_COLUMNS = ["id", "first_name", "last_name", "session_date", "session_id",
                          "assessment_title", "subject_title", "letter", "cycle", "pre", "mid",
                          "post", "version", "score", "max_score", "normalized_score"]

# Cell of a calendar day without an entry: tutors 'N' (no session), students
# 'A' (so a day with no session reads like an absence, as delivered).
TUTOR_FILL = "N"
STUDENT_FILL = "A"


def conform_columns(df: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None
                    ) -> DataFrame:
    """Keep ``columns`` in order, adding any missing one as nulls of ``types[name]``."""
    have = set(df.columns)
    types = types or {}
    return df.select(*[F.col(c) if c in have else F.lit(None).cast(types.get(c, "string")).alias(c)
                       for c in columns])


def display_headers(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename columns to their display headers."""
    return df.withColumnsRenamed(dict(mapping))


def stored_days(per_day: DataFrame) -> DataFrame:
    """The totals per group and day of a grouped report, kept in a run folder: its
    calendar, its rows and its file then share one pass over the extract."""
    folder = new_run_dir(per_day.sparkSession, "day-totals")
    per_day.write.parquet(folder)
    return per_day.sparkSession.read.parquet(folder)


# -- tutor reports ---------------------------------------------------------------------------

def tutor_session_log_from(extract: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The session log: the 11 extract columns under display headers. A column
    that the extract lacks is delivered empty."""
    cols = [c for c, _ in TUTOR_LOG_HEADERS]
    return display_headers(conform_columns(extract, [*by, *cols], TUTOR_LOG_TYPES), TUTOR_LOG_HEADERS)


def tutor_summary_grid_from(extract: DataFrame, by: Sequence[str] = (), *,
                            store: Callable[[DataFrame], DataFrame] = stored_days) -> DayGrid:
    """Grouped tutor report; ``store`` keeps its totals per day.

    Totals per (first name, last name, tutor id, program name), rows with a null
    key left out: students reported (sum, nulls as 0), the substitute flag and
    the number of sessions. The grid is per tutor (names and id, any program,
    a null program included) and marks each session day 'P' once per session;
    every totals row of a tutor carries that tutor's grid. A tutor whose
    sessions all lack a date has no grid and so no row.
    """
    by = list(by)
    rows = extract.withColumn("day", session_day("session_date"))
    per_day = (rows.groupBy(*by, *TUTOR_TOTAL_KEYS, "day")
                   .agg(F.sum("student_count").alias("_students"),
                        F.count("session_id").alias("_sessions"),
                        F.bool_or("substitute").alias("_substitute")))
    per_day = store(per_day)
    bounds = calendar_bounds(per_day, "day", by)
    joined = join_tutor_grid(tutor_totals(per_day, by), tutor_day_grid(per_day, by), by)
    columns = TUTOR_TOTAL_KEYS + TUTOR_TOTALS
    return DayGrid(joined.select(*by, *columns, "cells"), bounds, by, columns,
                   TUTOR_TOTAL_KEYS, TUTOR_FILL)


def tutor_totals(per_day: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per first name, last name, tutor id and program name (rows with a null key
    left out): students reported (nulls as 0, 0 when all are null), the
    substitute flag and the sessions taught, from per-day partial totals."""
    return (drop_null_keys(per_day, TUTOR_TOTAL_KEYS).groupBy(*by, *TUTOR_TOTAL_KEYS)
            .agg(sum_or_zero("_students").alias("total_students"),
                 substitute_flag("_substitute").alias("substitute_flag"),
                 F.sum("_sessions").alias("sessions")))


def tutor_day_grid(per_day: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per tutor (names and id, any program, a null program included): the
    day -> cell map, 'P' once per session of the day."""
    grid_days = (drop_null_keys(per_day, TUTOR_GRID_KEYS).where(F.col("day").isNotNull())
                 .groupBy(*by, *TUTOR_GRID_KEYS, "day").agg(F.sum("_sessions").alias("_n"))
                 .select(*by, *TUTOR_GRID_KEYS, "day",
                         repeated_mark("P", F.col("_n")).alias("_cell")))
    return grid_days.groupBy(*by, *TUTOR_GRID_KEYS).agg(cells_map("day", "_cell").alias("cells"))


def join_tutor_grid(totals: DataFrame, grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every program row of a tutor carries that tutor's grid (many to one)."""
    return totals.join(grid, [*by, *TUTOR_GRID_KEYS], "inner")


def tutor_session_log(tables: Tables, filters: Filters) -> DataFrame:
    """Tutor request, sort key 'all'. Nothing without a filter."""
    return tutor_session_log_from(tutor_sessions(tables, filters, require_filter=True))


def tutor_attendance_summary(tables: Tables, filters: Filters) -> DayGrid:
    """Tutor request, sort key 'group_tutors'. Nothing without a filter."""
    return tutor_summary_grid_from(tutor_sessions(tables, filters, require_filter=True))


def tutor_program_totals(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Per tutor and program over the selected sessions: students reported, the
    substitute flag and sessions taught (the grouped tutor report's totals)."""
    ext = drop_null_keys(tutor_sessions(tables, filters), TUTOR_TOTAL_KEYS)
    return (ext.groupBy(*TUTOR_TOTAL_KEYS)
               .agg(sum_or_zero("student_count").alias("total_students"),
                    substitute_flag("substitute").alias("substitute_flag"),
                    F.count("session_id").alias("sessions")))


# -- student attendance reports ------------------------------------------------------------

def student_session_log_from(extract: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The attendance log: session day instead of timestamp, plus the P/A mark.

    ``session_id`` is the attendance row's own id, as in the extract.
    """
    return extract.select(*by, *[
        session_day("session_date").alias("session_date") if c == "session_date"
        else attendance_mark("absent").alias("present") if c == "present" else F.col(c)
        for c in STUDENT_LOG_COLUMNS])


def student_summary_grid_from(extract: DataFrame, by: Sequence[str] = (), *,
                              cross_program: bool = False,
                              store: Callable[[DataFrame], DataFrame] = stored_days) -> DayGrid:
    """Grouped student attendance report; ``store`` keeps its totals per day.

    Groups are (id, first name, last name, subject, program name), rows with a
    null key left out. Totals: minutes (nulls as 0), absences, and
    ``present_count`` = all rows of the group, absences included, as
    delivered. Cells join a day's marks in session-time order; gap days read
    'A'. A group with no dated row is dropped.

    The delivered report matched totals to grids on the student and subject
    only, pairing each program's totals with every program's grid;
    ``cross_program=True`` reproduces that, adding ``grid_program_name``.
    """
    by = list(by)
    rows = (extract.withColumn("day", session_day("session_date"))
                   .withColumn("_mark", attendance_mark("absent")))
    all_days = (rows.groupBy(*by, *STUDENT_KEYS, "day")
                .agg(F.sum(F.coalesce("duration", F.lit(0))).alias("_minutes"),
                     F.count_if(F.coalesce("absent", F.lit(False))).alias("_absent"),
                     F.count(F.lit(1)).alias("_rows"),
                     joined_marks("session_date", "session_id", "_mark").alias("_cell")))
    all_days = store(all_days)
    bounds = calendar_bounds(all_days, "day", by)
    per_day = drop_null_keys(all_days, STUDENT_KEYS)
    groups = student_totals_and_grid(per_day, by)
    rows_out, columns, order = join_student_grid(groups, by, cross_program=cross_program)
    return DayGrid(rows_out, bounds, by, columns, order, STUDENT_FILL)


def student_totals_and_grid(per_day: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (id, first name, last name, subject, program name), from per-day
    partials: minutes (nulls as 0), absences, ``present_count`` = all rows
    (absences included, as delivered) and the day -> cell map of the dated rows."""
    return (per_day.groupBy(*by, *STUDENT_KEYS)
            .agg(F.sum("_minutes").cast("bigint").alias("duration_total"),
                 F.sum("_absent").cast("bigint").alias("absent_count"),
                 F.sum("_rows").cast("bigint").alias("present_count"),
                 cells_map("day", "_cell").alias("cells")))


def join_student_grid(groups: DataFrame, by: Sequence[str] = (), *, cross_program: bool = False
                      ) -> tuple[DataFrame, list[str], list[str]]:
    """Match totals to grids: on all five keys (a group with no dated row has
    no grid and no row), or with ``cross_program`` on the student and subject
    only, pairing each program's totals with every program's grid (adds
    ``grid_program_name``). Returns rows, report columns and row order."""
    if not cross_program:
        rows = groups.where(F.size("cells") > 0).select(*by, *STUDENT_KEYS, *STUDENT_TOTALS,
                                                         "cells")
        return rows, STUDENT_KEYS + STUDENT_TOTALS, STUDENT_KEYS
    match = ["id", "first_name", "last_name", "subject"]
    totals = groups.select(*by, *STUDENT_KEYS, *STUDENT_TOTALS)
    grids = groups.where(F.size("cells") > 0).select(
        *by, *match, F.col("program_name").alias("grid_program_name"), "cells")
    columns = STUDENT_KEYS + STUDENT_TOTALS + ["grid_program_name"]
    rows = totals.join(grids, [*by, *match], "inner").select(*by, *columns, "cells")
    return rows, columns, STUDENT_KEYS + ["grid_program_name"]


def student_session_log(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Student request, data type 'Sessions', sort key 'all'."""
    return student_session_log_from(student_sessions(tables, filters))


def student_attendance_summary(tables: Tables, filters: Filters = NO_FILTERS, *,
                               cross_program: bool = False) -> DayGrid:
    """Student request, data type 'Sessions', sort key 'group_students'."""
    return student_summary_grid_from(student_sessions(tables, filters),
                                     cross_program=cross_program)


def student_subject_totals(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Per student, subject and program: the grouped report's totals, plus
    ``attended`` (rows not marked absent)."""
    ext = drop_null_keys(student_sessions(tables, filters), STUDENT_KEYS)
    return (ext.groupBy(*STUDENT_KEYS)
               .agg(sum_or_zero("duration").alias("duration_total"),
                    F.count_if(F.coalesce("absent", F.lit(False))).alias("absent_count"),
                    F.count(F.lit(1)).alias("present_count"),
                    F.count_if(~F.coalesce("absent", F.lit(False))).alias("attended")))


# -- assessment reports ----------------------------------------------------------------------

def assessment_columns(extract: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The 15 delivered extract columns in report order; a missing one fails."""
    missing = [c for c in ASSESSMENT_LOG_COLUMNS[:-1] if c not in extract.columns]
    if missing:
        raise ValueError(f"assessment extract lacks {missing}")
    return extract.select(*by, *ASSESSMENT_LOG_COLUMNS[:-1])


def assessment_log_from(extract: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The assessment log: 15 extract columns (session day instead of the
    timestamp) and the normalized percentage score."""
    cols = assessment_columns(extract, by)
    return cols.select(*by, *[session_day("session_date").alias(c) if c == "session_date"
                              else F.col(c) for c in ASSESSMENT_LOG_COLUMNS[:-1]],
                       normalized_score("score", "max_score").alias("normalized_score"))


def gate_on_sessions(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Results only if the same request also selects at least one attendance
    row; for one request that is a single bounded probe (``isEmpty``). Batches
    apply the same rule per request from their match counts."""
    return results.where(F.lit(False)) if sessions.isEmpty() else results


def assessment_log(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Student request, data type 'Assessments', sort key 'all'.

    The report exists only when the same request also selects at least one
    attendance row; that check is one bounded probe (``isEmpty``).
    """
    return gate_on_sessions(assessment_log_from(student_assessments(tables, filters)),
                            student_sessions(tables, filters))


def assessments_by_student(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Student request, data type 'Assessments', sort key 'group_students': the
    assessment log in ascending student id (other columns break ties so the
    file is reproducible)."""
    return assessment_log(tables, filters).orderBy("id", "session_date", "session_id",
                                                   "assessment_title", "score")


def student_summaries_by_program(tables: Tables) -> DayGrid:
    """The grouped student attendance report of every program at once.

    Each non-null session ``program_id`` is a report of its own (as if it were
    a request's only filter), with its own calendar; a program id with no
    programs row yields no rows, since its program name is null.
    """
    ext = student_sessions(tables, with_dims=True)
    rows = (ext.where(F.col("_f_program_id").isNotNull())
               .withColumnRenamed("_f_program_id", "program_id")
               .drop("_f_location_id", "_f_semester_id", "_f_session_id", "_f_subject_id"))
    return student_summary_grid_from(rows, ["program_id"])
