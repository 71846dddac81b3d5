"""How full locations are at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.columns import session_day
from markbook.operators.running import running_totals
from markbook.sources.tables import Tables

# A start as typed: "15:30", "15.30", "15:30:00", "3:30 PM".
TYPED_TIME = r"(?i)^\s*([0-9]{1,2})[:.]([0-9]{2})(?::([0-9]{2}))?\s*(AM|PM)?\s*$"


def typed_seconds(text: str) -> Column:
    """Seconds after midnight of a time of day as typed; null if it is none."""
    hour, minute, second = (F.regexp_extract(text, TYPED_TIME, i).try_cast("int") for i in (1, 2, 3))
    half = F.upper(F.regexp_extract(text, TYPED_TIME, 4))
    second = F.coalesce(second, F.lit(0))
    hour = F.when((half == "") & (hour < 24), hour).when(
        (half != "") & hour.between(1, 12), hour % 12 + F.when(half == "PM", 12).otherwise(0))
    return F.when((minute < 60) & (second < 60), hour * 3600 + minute * 60 + second)


def location_peak_load(tables: Tables) -> DataFrame:
    """Per location and day with a start: the most sessions running at one start,
    the earliest such start, and the most students there at one start.

    A session at midnight (only its day was entered) starts at its typed time.
    Undated sessions, those without any time, and those without a duration above
    0 are left out. Starts and ends are added up per moment, so a busy location is
    never compared with itself session by session."""
    day = session_day("session_date").cast("timestamp_ntz")
    starts = F.when(F.col("session_date") != day, F.col("session_date")).otherwise(
        day + typed_seconds("start_time") * F.expr("INTERVAL '1' SECOND"))
    held = (tables.sessions.where(F.col("duration") > 0)
                  .select("location_id", starts.alias("starts"), "duration", "student_count")
                  .where(F.col("starts").isNotNull()))
    ends = F.col("starts") + F.col("duration") * F.expr("INTERVAL '1' MINUTE")
    changes = held.select("location_id", F.explode(F.array(
        F.struct(F.col("starts").alias("at"), F.lit(1).alias("sessions"), F.col("student_count").alias("students")),
        F.struct(ends.alias("at"), F.lit(-1).alias("sessions"), (-F.col("student_count")).alias("students")))).alias("change"))
    running = running_totals(changes.select("location_id", "change.*"), ["location_id"], "at", session_day("at"),
                             ["sessions", "students"])
    at_starts = running.join(held.select("location_id", F.col("starts").alias("at")).distinct(), ["location_id", "at"], "left_semi")
    return (at_starts.groupBy("location_id", session_day("at").alias("day"))
                     .agg(F.min(F.struct((-F.col("sessions")).alias("fewer"), "at")).alias("peak"),
                          F.max("students").alias("peak_students"))
                     .select("location_id", "day", (-F.col("peak.fewer")).alias("peak_sessions"),
                             F.col("peak.at").alias("peak_time"), "peak_students"))
