"""Attendance analytics over sessions and attendance marks.

Attendance rows are always taken with copies (same attendance ``id``) counted
once. Grouped counts rely on Spark's partial aggregation, so a hot key (the
walk-in account, the busiest location) is pre-combined on the map side; exact
distinct counts are planned by Spark as a pre-deduplicating aggregation on
(group, value) before the group shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.columns import (attendance_mark, count_true, month_start, session_day,
                                        sum_or_zero, week_start)
from markbook.operators.components import connected_components
from markbook.operators.grid import calendar_days
from markbook.operators.extracts import attendance_rows, student_sessions
from markbook.operators.grid import joined_marks
from markbook.operators.runs import longest_runs
from markbook.sources.tables import Tables

# Relative standard error of the approximate distinct counts: 0.5% keeps the
# estimates within 2% of the exact count with a wide margin (4 standard errors).
APPROX_DISTINCT_RSD = 0.005
# Top-k size of the most-absent report.
TOP_ABSENT_LIMIT = 100


def _not_absent(col: str = "absent"):
    return ~F.coalesce(F.col(col), F.lit(False))


def _rate(num: str, den) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), den.cast("double"))


def _attendance_with_sessions(tables: Tables, *session_cols: str, dated: bool = False) -> DataFrame:
    """Distinct attendance rows whose session exists, with session columns."""
    se = tables.sessions.select(F.col("id").alias("_sid"), *session_cols)
    if dated:
        se = se.where(F.col("session_date").isNotNull())
    att = attendance_rows(tables.session_students)
    return att.join(se, att.session_id == se._sid, "inner").drop("_sid")


def student_absence_rates(tables: Tables) -> DataFrame:
    """Per student id (known or not): marks, absences, unmarked rows and the
    share of marked rows that are absences."""
    att = attendance_rows(tables.session_students)
    agg = att.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("marks"), count_true("absent").alias("absences"),
        F.count_if(F.col("absent").isNull()).alias("unmarked"))
    return agg.withColumn("absence_rate", _rate("absences", F.col("marks") - F.col("unmarked")))


def location_semester_attendance(tables: Tables) -> DataFrame:
    """Per location and semester (null its own group): sessions with attendance,
    marks, absences and distinct students."""
    rows = _attendance_with_sessions(tables, "location_id", "semester_id")
    return rows.groupBy("location_id", "semester_id").agg(
        F.countDistinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("marks"),
        count_true("absent").alias("absences"), F.countDistinct("student_id").alias("students"))


def program_subject_enrollment(tables: Tables) -> DataFrame:
    """Per program and subject label (nulls their own groups): distinct students,
    marks and the first and last day taught."""
    ext = student_sessions(tables).withColumn("day", session_day("session_date"))
    return ext.groupBy("program_name", "subject").agg(
        F.countDistinct("id").alias("students"), F.count(F.lit(1)).alias("marks"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def top_absent_students(tables: Tables, limit: int = TOP_ABSENT_LIMIT) -> DataFrame:
    """The known students with the most absences (ties to the smaller id),
    numbered from 1. Spark plans the ordered limit as a per-partition top-k
    merged once, so only ``limit`` rows per partition move. Only absences are
    compared to leave out copies, which are alike in all columns."""
    st = tables.students.select(F.col("id").alias("student_id"), "first_name", "last_name")
    absent = attendance_rows(tables.session_students.where("absent"))
    counts = (absent.join(st.select("student_id"), "student_id", "left_semi")
                    .groupBy("student_id").agg(F.count(F.lit(1)).alias("absences")))
    top = counts.orderBy(F.desc("absences"), F.asc("student_id")).limit(limit)
    ranked = top.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc("absences"), F.asc("student_id"))).cast("int"))
    return (ranked.join(st, "student_id", "left")
                  .select("position", "student_id", "first_name", "last_name", "absences"))


def substitute_rate_by_location(tables: Tables) -> DataFrame:
    """Per location: sessions, substitute sessions, sessions with the flag
    unknown, and the substitute share of sessions whose flag is known."""
    agg = tables.sessions.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("sessions"), count_true("substitute").alias("substitute_sessions"),
        F.count_if(F.col("substitute").isNull()).alias("substitute_unknown"))
    return agg.withColumn("substitute_rate", _rate(
        "substitute_sessions", F.col("sessions") - F.col("substitute_unknown")))


def tutor_monthly_workload(tables: Tables) -> DataFrame:
    """Per tutor id and calendar month: sessions, minutes, substitute sessions,
    students reported and distinct locations."""
    s = tables.sessions.where(F.col("tutor_id").isNotNull() & F.col("session_date").isNotNull())
    return s.groupBy("tutor_id", month_start("session_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), sum_or_zero("duration").alias("minutes"),
        count_true("substitute").alias("substitute_sessions"),
        sum_or_zero("student_count").alias("students_reported"),
        F.countDistinct("location_id").alias("locations"))


def weekly_attendance_trend(tables: Tables) -> DataFrame:
    """Per location and week (starting Monday): marks, absences and the share of
    recorded marks that are absences."""
    rows = _attendance_with_sessions(tables, "location_id", "session_date", dated=True)
    agg = rows.groupBy("location_id", week_start(session_day("session_date")).alias("week_start")
                       ).agg(F.count(F.lit(1)).alias("marks"),
                             count_true("absent").alias("absences"),
                             F.count("absent").alias("_recorded"))
    return agg.select("location_id", "week_start", "marks", "absences",
                      _rate("absences", F.col("_recorded")).alias("absence_rate"))


def daily_location_attendance(tables: Tables) -> DataFrame:
    """Per location and day with a session: sessions held (with or without
    attendance), marks, absences and distinct students."""
    se = (tables.sessions.where(F.col("session_date").isNotNull())
                .select(F.col("id").alias("_sid"), "location_id",
                        session_day("session_date").alias("day")))
    att = attendance_rows(tables.session_students).select(
        "session_id", F.col("id").alias("_row"), "absent", "student_id")
    rows = se.join(att, se._sid == att.session_id, "left")
    return rows.groupBy("location_id", "day").agg(
        F.countDistinct("_sid").alias("sessions"), F.count("_row").alias("marks"),
        count_true("absent").alias("absences"), F.countDistinct("student_id").alias("students"))


def grade_level_attendance(tables: Tables) -> DataFrame:
    """Per grade level of known students (null and out-of-range values kept):
    students, marks, absences and the absence share of recorded marks. Marks are
    added up per student first, so few rows meet the grades."""
    # the same student in a grade counts once, marks for each row that names them
    st = tables.students.groupBy(F.col("id").alias("_stid"), "grade_level").agg(F.count(F.lit(1)).alias("_named"))
    # copies are alike in all columns; as keys alone, rows take less memory
    per_student = tables.session_students.select("id", "student_id", "absent").distinct().groupBy("student_id").agg(
        F.count(F.lit(1)).alias("marks"), count_true("absent").alias("absences"), F.count("absent").alias("_recorded"))
    rows = per_student.join(st, per_student.student_id == st._stid, "inner")
    agg = rows.groupBy("grade_level").agg(
        F.count(F.lit(1)).alias("students"),
        *[F.sum(F.col(c) * F.col("_named")).alias(c) for c in ("marks", "absences", "_recorded")])
    return agg.select("grade_level", "students", "marks", "absences",
                      _rate("absences", F.col("_recorded")).alias("absence_rate"))


def student_activity_span(tables: Tables) -> DataFrame:
    """Per student id: marks, first and last session day, and days present."""
    rows = _attendance_with_sessions(tables, "session_date").withColumn(
        "day", session_day("session_date"))
    return rows.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("marks"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct(F.when(_not_absent(), F.col("day"))).alias("days_present"))


def tutor_student_pairs(tables: Tables) -> DataFrame:
    """Per tutor and student: distinct sessions together, sessions attended and
    the first and last session day.

    A student's marks in a session become one row first, whether they are copies
    or not, so that sessions are counted without telling them apart again."""
    day = session_day("session_date")
    taught = (tables.sessions.where(F.col("tutor_id").isNotNull()).groupBy(F.col("id").alias("session_id"), "tutor_id")
              .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day")))
    together = tables.session_students.groupBy("session_id", "student_id").agg(F.bool_or(_not_absent()).alias("attended"))
    return together.join(taught, "session_id").groupBy("tutor_id", "student_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("attended").alias("attended"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def session_calendar_by_location(tables: Tables) -> DataFrame:
    """Per location, every day from its first to its last session day with the
    number of sessions that day (0 on gap days)."""
    per_day = (tables.sessions.where(F.col("session_date").isNotNull())
               .groupBy("location_id", session_day("session_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    days = calendar_days(per_day, "day", ["location_id"])
    return days.join(per_day, ["location_id", "day"], "left").select(
        "location_id", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("sessions"))


def attendance_day_marks(tables: Tables) -> DataFrame:
    """Per student, subject, program and day (null subject or program their own
    groups): the day's marks joined by ' ,' in session-time order, and their
    number."""
    ext = (student_sessions(tables).where(F.col("session_date").isNotNull())
           .withColumn("day", session_day("session_date"))
           .withColumn("_mark", attendance_mark("absent")))
    return ext.groupBy("id", "subject", "program_name", "day").agg(
        joined_marks("session_date", "session_id", "_mark").alias("marks"),
        F.count(F.lit(1)).alias("mark_count"))


def absence_streaks(tables: Tables) -> DataFrame:
    """Per student id over dated attendance in session-time order (then row id):
    marks, the longest run of absences and the run still open at the end."""
    rows = _attendance_with_sessions(tables, "session_date", dated=True)
    runs = longest_runs(rows, "student_id", ["session_date", "id"], F.col("absent"))
    return runs.select("student_id", F.col("rows").alias("marks"),
                       F.col("longest_run").alias("longest_absent_run"),
                       F.col("trailing_run").alias("current_absent_run"))


def approx_distinct_students_by_location(tables: Tables) -> DataFrame:
    """Per location: estimated distinct students (HyperLogLog++ sketches merged
    across partitions)."""
    rows = _attendance_with_sessions(tables, "location_id")
    return rows.groupBy("location_id").agg(
        F.approx_count_distinct("student_id", APPROX_DISTINCT_RSD).cast("bigint")
         .alias("students_estimate"))


def approx_daily_active_students(tables: Tables) -> DataFrame:
    """Per session day: estimated distinct students present (not absent)."""
    rows = (_attendance_with_sessions(tables, "session_date", dated=True)
            .where(_not_absent()))
    return rows.groupBy(session_day("session_date").alias("day")).agg(
        F.approx_count_distinct("student_id", APPROX_DISTINCT_RSD).cast("bigint")
         .alias("present_estimate"))


def co_attendance_groups(tables: Tables) -> DataFrame:
    """Per student id in the attendance table: the smallest student id linked to
    it through shared sessions (its group) and the group's size."""
    comps = connected_components(tables.session_students, "student_id", "session_id")
    return comps.select("student_id", F.col("component").alias("group_id"),
                        F.col("size").alias("group_size"))


def student_retention_cohorts(tables: Tables) -> DataFrame:
    """Per cohort (the students first present in a month) and month in which any of
    them is present: the cohort's size, how many are present, and their share.

    A student's months are few, as the calendar bounds them, so one aggregation
    finds both the first and all others."""
    present = student_sessions(tables).where(_not_absent() & F.col("session_date").isNotNull())
    months = present.groupBy("id").agg(F.collect_set(month_start("session_date")).alias("months"))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
                    .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_students")))
    # all of a cohort are present in its own month
    size = F.max("active_students").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "month", size.alias("cohort_size"), "active_students",
                         (F.col("active_students") / size).alias("retention"))
