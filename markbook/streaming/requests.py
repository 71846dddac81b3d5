"""The long-running report request consumer.

Report requests are read as a stream of files. Each micro-batch is served
with the batch server (``plans.serving``), which writes the reports, the
batch's outcomes and a new ledger snapshot.

The consumer can stop at any moment. Every attempt at a batch works in a folder
of its own, and counts only once a commit record names it, the last thing that
is written. A batch that is replayed without a record is served anew, from the
same requests and the ledger before it, and writes the same files over those of
the attempt that was cut short; one with a record is skipped. A message that an
earlier batch has served (a redelivery or a copied delivery) is dropped, so each
message is served once, by its first delivery.

Every ``COMPACTED`` batches the outcomes so far are written together, so that a
batch reads few folders however long the consumer has run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from markbook.plans.serving import OUTCOME_COLUMNS, serve_batch
from markbook.sources.tables import Tables
from markbook.streaming.sources import batch_path, last_batches, stream_table, write_batch_once

OUTCOME_SCHEMA = ("message_id bigint, s3_output_key string, report string, outcome string, "
                  "report_rows bigint")
COMMIT_SCHEMA = "batch_id bigint, outcomes_path string, all_so_far boolean, ledger_path string"
COMPACTED = 50


def _commits(spark: SparkSession, work: str) -> list[Row]:
    """The commit records that are needed to know what was served, in order:
    from the last one on whose outcomes hold all before it."""
    folders = last_batches(spark, f"{work}/commits", COMPACTED)
    rows = spark.read.schema(COMMIT_SCHEMA).parquet(*folders).orderBy("batch_id").collect() if folders else []
    whole = [i for i, row in enumerate(rows) if row["all_so_far"]]
    return rows[whole[-1]:] if whole else rows


def _outcomes(spark: SparkSession, commits: list[Row]) -> DataFrame:
    if not commits:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*[row["outcomes_path"] for row in commits])


def _ledger(tables: Tables, commits: list[Row]) -> DataFrame:
    """The ledger as the last committed batch left it (the source table before any)."""
    return tables.spark.read.parquet(commits[-1]["ledger_path"]) if commits else tables.organization_report


def serve_request_stream(spark: SparkSession, tables_dir: str, work_dir: str, *,
                         once: bool = True, max_files_per_trigger: int | None = None,
                         processing_time: str = "30 seconds"):
    """Start the consumer over ``<tables_dir>/report_requests`` and return the
    streaming query. Reports are read from the other tables of ``tables_dir``
    as they stand when each batch is served. With ``once`` the query serves
    what has arrived and stops."""
    work = work_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        commits = _commits(spark, work)
        if commits and commits[-1]["batch_id"] >= batch_id:
            return
        served = _outcomes(spark, commits)
        fresh = batch.join(served.select("message_id"), "message_id", "left_anti").persist()
        attempt = f"{batch_path(f'{work}/batches', batch_id)}/attempt-{uuid.uuid4().hex[:12]}"
        try:
            tables = Tables.load(spark, tables_dir)
            tables = (tables.with_table("report_requests", fresh)
                            .with_table("organization_report", _ledger(tables, commits)))
            result = serve_batch(tables, attempt, reports_root=work)
            outcomes, whole = f"{attempt}/outcomes", (batch_id + 1) % COMPACTED == 0
            if whole:
                outcomes = f"{attempt}/outcomes-so-far"
                served.unionByName(result.outcomes.select(*OUTCOME_COLUMNS)).write.parquet(outcomes)
            write_batch_once(spark.createDataFrame([(batch_id, outcomes, whole, result.ledger_path)], COMMIT_SCHEMA),
                             f"{work}/commits", batch_id)
        finally:
            fresh.unpersist()

    requests = stream_table(spark, tables_dir, "report_requests",
                            max_files_per_trigger=max_files_per_trigger)
    writer = (requests.writeStream.option("checkpointLocation", f"{work}/checkpoint")
                      .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime=processing_time)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def served_outcomes(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per message served so far, across all committed batches."""
    return _outcomes(spark, _commits(spark, work_dir.rstrip("/")))


def served_ledger(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    return _ledger(Tables.load(spark, tables_dir), _commits(spark, work_dir.rstrip("/")))
