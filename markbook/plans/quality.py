"""Data-quality checks over the operational tables.

Each check returns the offending rows (or a profile) so staff can correct the
source. Existence tests are left or anti joins against the id columns of the
dimension tables, which the optimizer broadcasts when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.columns import session_day
from markbook.operators.extracts import attendance_rows
from markbook.sources.schemas import TABLE_NAMES
from markbook.sources.tables import Tables

# Outer white space as Python's str.strip() removes it (Unicode white space).
OUTER_SPACE = r"(?U)^\s+|\s+$"


def duplicate_attendance_entries(tables: Tables) -> DataFrame:
    """Student-session pairs marked under two or more attendance ids, with the
    ids and whether their absent values differ (null differs from both)."""
    att = attendance_rows(tables.session_students)
    agg = att.groupBy("student_id", "session_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_list("id")).alias("ids"),
        (F.countDistinct(F.coalesce(F.col("absent").cast("string"), F.lit("null"))) > 1)
        .alias("absent_values_differ"))
    return agg.where(F.col("entries") >= 2)


def orphan_attendance_rows(tables: Tables) -> DataFrame:
    """Attendance rows pointing at a missing student or session."""
    att = attendance_rows(tables.session_students)
    st = tables.students.select(F.col("id").alias("_stid"))
    se = tables.sessions.select(F.col("id").alias("_sid"))
    rows = (att.join(st, att.student_id == st._stid, "left")
               .join(se, att.session_id == se._sid, "left"))
    out = rows.select("id", "student_id", "session_id",
                      F.col("_stid").isNull().alias("missing_student"),
                      F.col("_sid").isNull().alias("missing_session"))
    return out.where(F.col("missing_student") | F.col("missing_session"))


def sessions_without_known_tutor(tables: Tables) -> DataFrame:
    """Sessions whose tutor id is null or names no tutor."""
    s = tables.sessions
    t = tables.tutors.select(F.col("id").alias("_tid"))
    rows = s.join(t, s.tutor_id == t._tid, "left").where(F.col("_tid").isNull())
    return rows.select(F.col("id").alias("session_id"), "tutor_id", "location_id", "session_date",
                       F.when(F.col("tutor_id").isNull(), F.lit("null_tutor"))
                        .otherwise(F.lit("unknown_tutor")).alias("reason"))


def student_count_reconciliation(tables: Tables) -> DataFrame:
    """Sessions whose reported student count is missing or differs from the
    number of attendance ids recorded for them."""
    # copies are alike in all columns; as keys alone, rows take less memory
    att = tables.session_students.select("session_id", "student_id", "id").distinct()
    per_session = att.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_marked"), F.countDistinct("student_id").alias("_students"))
    s = tables.sessions
    rows = s.join(per_session, s.id == per_session.session_id, "left")
    out = rows.select(F.col("id").alias("session_id"), "location_id",
                      F.col("student_count").alias("reported"),
                      F.coalesce("_marked", F.lit(0)).cast("bigint").alias("marked"),
                      F.coalesce("_students", F.lit(0)).cast("bigint").alias("students"))
    out = out.where(F.col("reported").isNull() | (F.col("reported") != F.col("marked")))
    return out.withColumn("difference", F.col("marked") - F.col("reported"))


def attendance_outside_timeframe(tables: Tables) -> DataFrame:
    """Attendance of limited-window students on days before their window starts
    or after it ends."""
    att = attendance_rows(tables.session_students)
    st = (tables.students.where(F.col("timeframe") & F.col("timeframe_start").isNotNull())
                .select(F.col("id").alias("_stid"), "timeframe_start", "timeframe_end"))
    se = (tables.sessions.where(F.col("session_date").isNotNull())
                .select(F.col("id").alias("_sid"), session_day("session_date").alias("session_day")))
    rows = (att.join(st, att.student_id == st._stid, "inner")
               .join(se, att.session_id == se._sid, "inner"))
    outside = (F.col("session_day") < F.col("timeframe_start")) | (
        F.col("timeframe_end").isNotNull() & (F.col("session_day") > F.col("timeframe_end")))
    return rows.where(outside).select("id", "student_id", "session_id", "session_day",
                                      "timeframe_start", "timeframe_end")


def tutor_double_booking(tables: Tables) -> DataFrame:
    """Tutors with two or more sessions starting at the same moment (entries at
    midnight, which carry only a day, are left out)."""
    s = tables.sessions.where(
        F.col("tutor_id").isNotNull() & F.col("session_date").isNotNull()
        & (F.col("session_date") != F.to_date("session_date").cast("timestamp_ntz")))
    agg = s.groupBy("tutor_id", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.sort_array(F.collect_list("id")).alias("session_ids"),
        F.countDistinct("location_id").alias("locations"))
    return agg.where(F.col("sessions") >= 2)


def attendance_subject_mismatch(tables: Tables) -> DataFrame:
    """Attendance rows whose subject differs from their session's subject."""
    att = attendance_rows(tables.session_students).select(
        "id", "session_id", F.col("subject_id").alias("attendance_subject_id"))
    se = tables.sessions.select(F.col("id").alias("_sid"), F.col("subject_id").alias("session_subject_id"))
    sj = tables.subjects.select(F.col("id").alias("_subject_key"))
    rows = (att.join(se, att.session_id == se._sid, "inner")
               .where(F.col("attendance_subject_id") != F.col("session_subject_id"))
               .join(sj, F.col("attendance_subject_id") == sj._subject_key, "left"))
    return rows.select("id", "session_id", "attendance_subject_id", "session_subject_id",
                       F.col("_subject_key").isNotNull().alias("known_subject"))


def source_null_profile(tables: Tables) -> DataFrame:
    """Per table and column: the table's rows (copies included) and the column's
    nulls. One aggregation pass per table."""
    parts = []
    for name in TABLE_NAMES:
        df = tables.table(name)
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                          for i, c in enumerate(df.columns)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(df.columns)]))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                   stacked.alias("_c")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "_c.column_name", "row_count", "_c.nulls")


def sessions_without_attendance(tables: Tables) -> DataFrame:
    """Sessions with no attendance row at all."""
    s = tables.sessions
    att = tables.session_students.select(F.col("session_id").alias("_sid"))
    rows = s.join(att, s.id == att._sid, "left_anti")
    return rows.select(F.col("id").alias("session_id"), "tutor_id", "location_id", "session_date",
                       "student_count")


def tutor_name_collisions(tables: Tables) -> DataFrame:
    """Names (outer white space removed, lower-cased) held by two or more tutor ids."""
    t = tables.tutors.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    norm = t.select("id",
                    F.lower(F.regexp_replace("first_name", OUTER_SPACE, "")).alias("first_name_norm"),
                    F.lower(F.regexp_replace("last_name", OUTER_SPACE, "")).alias("last_name_norm"))
    agg = norm.groupBy("first_name_norm", "last_name_norm").agg(
        F.countDistinct("id").alias("tutors"), F.sort_array(F.collect_set("id")).alias("tutor_ids"))
    return agg.where(F.col("tutors") >= 2)
