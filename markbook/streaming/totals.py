"""Incremental totals over streamed tables.

Each job is a streaming aggregation in complete mode with a checkpoint, so a
stop and restart resumes from the saved state and the totals stay exact. No
watermark is set: back-dated sessions and far-apart copies must still count,
so the state keeps every key (bounded by locations x days, or by distinct
attendance ids for the de-duplicating job; a RocksDB state store keeps the
latter off the heap). Each trigger's complete result is written to its own
batch folder; the latest completed one is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.columns import count_true, hour_start, session_day, sum_or_zero
from markbook.plans.requests import decode_requests
from markbook.sources.tables import Tables
from markbook.streaming.sources import latest_batch, stream_table, write_batch_once

SESSION_DAY_SCHEMA = "location_id bigint, day date, sessions bigint, minutes bigint"
LOCATION_TOTALS_SCHEMA = "location_id bigint, marks bigint, absences bigint, students bigint"
ARRIVALS_SCHEMA = "hour_start timestamp_ntz, entity string, deliveries bigint, messages bigint"


def _run_complete(agg: DataFrame, work_dir: str, name: str, *, once: bool = True,
                  processing_time: str | None = None):
    sink = f"{work_dir.rstrip('/')}/{name}/totals"
    writer = (agg.writeStream.outputMode("complete")
                 .option("checkpointLocation", f"{work_dir.rstrip('/')}/{name}/checkpoint")
                 .foreachBatch(lambda df, batch_id: write_batch_once(df, sink, batch_id)))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query, sink


def session_day_counts(spark: SparkSession, source_dir: str, work_dir: str, *,
                       once: bool = True, max_files_per_trigger: int | None = None):
    """Per location and session day: sessions and minutes (nulls as 0), from a
    stream of session files. Returns the streaming query and its sink folder."""
    s = stream_table(spark, source_dir, "sessions", max_files_per_trigger=max_files_per_trigger)
    agg = (s.where(F.col("session_date").isNotNull())
            .groupBy("location_id", session_day("session_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), sum_or_zero("duration").alias("minutes")))
    return _run_complete(agg, work_dir, "session_day_counts", once=once)


def attendance_location_totals(spark: SparkSession, source_dir: str, work_dir: str, *,
                               once: bool = True, max_files_per_trigger: int | None = None):
    """Per location: distinct attendance ids, absences among them and distinct
    students, from a stream of attendance files matched to the sessions table.

    Copies of an attendance id are dropped by a stateful de-duplication that
    remembers every id across batches and restarts. Distinct students come
    from a second de-duplication on (location, student); the two streaming
    queries share the source and are joined when read.
    """
    sessions = Tables.load(spark, source_dir).sessions.select(
        F.col("id").alias("_sid"), "location_id")
    att = stream_table(spark, source_dir, "session_students",
                       max_files_per_trigger=max_files_per_trigger).dropDuplicates(["id"])
    matched = att.join(sessions, att.session_id == sessions._sid, "inner")
    marks = matched.groupBy("location_id").agg(F.count(F.lit(1)).alias("marks"),
                                                count_true("absent").alias("absences"))
    students = (matched.dropDuplicates(["location_id", "student_id"])
                       .groupBy("location_id").agg(F.count(F.lit(1)).alias("students")))
    q1, sink1 = _run_complete(marks, work_dir, "attendance_marks", once=once)
    q2, sink2 = _run_complete(students, work_dir, "attendance_students", once=once)
    return (q1, q2), (sink1, sink2)


def request_arrivals(spark: SparkSession, source_dir: str, work_dir: str, *,
                     once: bool = True, max_files_per_trigger: int | None = None):
    """Per arrival hour and decoded entity (null when invalid): distinct
    deliveries and distinct messages, from a stream of request files."""
    rr = stream_table(spark, source_dir, "report_requests",
                      max_files_per_trigger=max_files_per_trigger)
    decoded = decode_requests(rr).select("message_id", "received_at", "entity",
                                         hour_start("received_at").alias("hour_start"))
    deliveries = decoded.groupBy("hour_start", "entity").agg(
        F.count(F.lit(1)).alias("deliveries"))
    messages = (decoded.dropDuplicates(["hour_start", "entity", "message_id"])
                       .groupBy("hour_start", "entity").agg(F.count(F.lit(1)).alias("messages")))
    q1, sink1 = _run_complete(deliveries, work_dir, "arrival_deliveries", once=once)
    q2, sink2 = _run_complete(messages, work_dir, "arrival_messages", once=once)
    return (q1, q2), (sink1, sink2)


def session_day_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_batch(spark, sink, SESSION_DAY_SCHEMA)


def attendance_location_totals_result(spark: SparkSession, sinks: tuple[str, str]) -> DataFrame:
    marks = latest_batch(spark, sinks[0], "location_id bigint, marks bigint, absences bigint")
    students = latest_batch(spark, sinks[1], "location_id bigint, students bigint")
    return marks.join(students, "location_id", "full").select(
        "location_id", F.coalesce("marks", F.lit(0)).cast("bigint").alias("marks"),
        F.coalesce("absences", F.lit(0)).cast("bigint").alias("absences"),
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"))


def request_arrivals_result(spark: SparkSession, sinks: tuple[str, str]) -> DataFrame:
    deliveries = latest_batch(spark, sinks[0],
                              "hour_start timestamp_ntz, entity string, deliveries bigint")
    messages = latest_batch(spark, sinks[1],
                            "hour_start timestamp_ntz, entity string, messages bigint")
    on = deliveries.hour_start.eqNullSafe(messages.hour_start) & deliveries.entity.eqNullSafe(
        messages.entity)
    return deliveries.join(messages, on, "inner").select(
        deliveries.hour_start, deliveries.entity, "deliveries", "messages")
