"""Streaming scans of the operational tables and durable per-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.sources.schemas import TABLE_SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, source_dir: str, name: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of its Parquet files, with the declared schema.

    ``<source_dir>/<name>`` may be a folder that new files land in; otherwise
    the file ``<source_dir>/<name>.parquet`` is read. Files are taken in
    arrival (modification) order.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{source_dir.rstrip('/')}/{name}"
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def _success_marker(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def batch_path(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/batch={batch_id:012d}"


def write_batch_once(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Write a micro-batch's output to its own folder, once.

    A batch replayed after a failure finds its folder complete and writes
    nothing, so the sink is idempotent under the at-least-once replay of
    ``foreachBatch``.
    """
    path = batch_path(sink_dir, batch_id)
    if _success_marker(df.sparkSession, path):
        return
    df.write.mode("overwrite").parquet(path)


def last_batches(spark: SparkSession, sink_dir: str, most: int) -> list[str]:
    """The folders of the last ``most`` completed batches, latest first."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: list[str] = []
    if fs.exists(p):
        folders = (status.getPath().toString() for status in fs.listStatus(p)
                   if status.getPath().getName().startswith("batch="))
        for folder in sorted(folders, reverse=True):
            if len(found) == most:
                break
            if _success_marker(spark, folder):
                found.append(folder)
    return found


def latest_batch(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """The output of the last completed batch (complete-mode totals)."""
    done = last_batches(spark, sink_dir, 1)
    return spark.read.parquet(*done) if done else spark.createDataFrame([], schema)
