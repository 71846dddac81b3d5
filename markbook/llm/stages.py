"""Intermediate results as tables in the job's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from markbook.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read again: what follows
    doesn't compute it anew, also when executors are lost."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
