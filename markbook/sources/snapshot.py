"""Typed copies of the operational tables in the lake.

Each table is read whole with its declared column types and written unchanged
(every row, copies included; nothing trimmed, recased, cast or deduplicated).
A stored column whose type differs from the declared one fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.sources.schemas import TABLE_NAMES
from markbook.sources.tables import Tables

SNAPSHOT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, column_count int"


def snapshot_tables(tables: Tables, target_dir: str) -> DataFrame:
    """Write every table to ``<target_dir>/<table>`` as Parquet and report, per
    table, the rows read, the rows in the written copy and the columns written.

    Row counts come from one aggregation per table over the source and one over
    the copy (which Parquet answers from its footers).
    """
    spark: SparkSession = tables.spark
    stats = []
    for name in TABLE_NAMES:
        df = tables.table(name)
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.parquet(path)
        written = spark.read.parquet(path)
        stats.append((name, df.count(), written.count(), len(written.columns)))
    return spark.createDataFrame(stats, SNAPSHOT_SCHEMA)
