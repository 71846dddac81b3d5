"""Longest and trailing runs of a condition in an ordered sequence, per key.

The rows of one key are ordered by sort columns. Rather than gathering a
key's whole sequence into one task (one student may hold a large share of all
rows), the rows are range-partitioned on (key, sort columns), so a busy key
spans several partitions, each holding one ordered stretch of it. Every
partition summarizes each stretch it holds (rows, leading run, trailing run,
longest run, all-true flag) batch by batch, numbered in range order. A key's
summaries are few, one for each batch of thousands of rows that it spans, and
are folded in order with an associative merge, so the result does not depend on
where ranges and batches end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "key long, part long, n long, lead long, trail long, longest long, all_true boolean"


def _stretch_summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summaries of each key's stretch within one sorted partition, batch by
    batch; ``part`` numbers the batches of all partitions in order."""
    for number, batch in enumerate(b for b in batches if len(b)):
        yield _batch_summaries(batch, (int(batch["part"].iloc[0]) << 32) + number)


def _batch_summaries(df: pd.DataFrame, part: int) -> pd.DataFrame:
    keys = df["key"].to_numpy()
    flag = df["flag"].to_numpy(dtype=bool)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], len(df)]
    rows = []
    for s, e in zip(starts, ends):
        f = flag[s:e]
        n = e - s
        idx = np.arange(n)
        # length of the run of true values ending at each position
        run = idx - np.maximum.accumulate(np.where(~f, idx, -1))
        false_pos = np.flatnonzero(~f)
        rows.append((int(keys[s]), part, int(n),
                     int(false_pos[0]) if len(false_pos) else int(n),
                     int(run[-1]), int(run.max()), bool(len(false_pos) == 0)))
    return pd.DataFrame(rows, columns=["key", "part", "n", "lead", "trail", "longest", "all_true"])


def _merge(acc: Column, x: Column) -> Column:
    """Summary of two consecutive stretches."""
    lead = F.when(acc["all_true"], acc["n"] + x["lead"]).otherwise(acc["lead"])
    trail = F.when(x["all_true"], acc["trail"] + x["n"]).otherwise(x["trail"])
    longest = F.greatest(acc["longest"], x["longest"], acc["trail"] + x["lead"])
    return F.struct((acc["n"] + x["n"]).alias("n"), lead.alias("lead"), trail.alias("trail"),
                    longest.alias("longest"), (acc["all_true"] & x["all_true"]).alias("all_true"))


def longest_runs(df: DataFrame, key: str, order_by: Sequence[str], condition: Column,
                 partitions: int | None = None) -> DataFrame:
    """Per ``key``: ``rows``, ``longest_run`` (most consecutive rows meeting
    ``condition`` in ``order_by`` order; null counts as not meeting it) and
    ``trailing_run`` (rows meeting it after the last row that does not; all
    rows when none fails). ``key`` must be integral; ``order_by`` must order
    each key's rows totally (end it with a unique id).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [f"_s{i}" for i in range(len(order_by))]
    rows = df.select(F.col(key).cast("long").alias("key"),
                     F.coalesce(condition, F.lit(False)).alias("flag"),
                     *[F.col(c).alias(s) for c, s in zip(order_by, sort_cols)])
    ranged = (rows.repartitionByRange(n_parts, "key", *sort_cols)
                  .sortWithinPartitions("key", *sort_cols)
                  .select("key", "flag", F.spark_partition_id().alias("part")))
    stretches = ranged.mapInPandas(_stretch_summaries, _SUMMARY_SCHEMA)
    zero = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("n", "lead", "trail", "longest")],
                    F.lit(True).alias("all_true"))
    merged = stretches.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("part", "n", "lead", "trail", "longest",
                                             "all_true"))).alias("parts"))
    total = F.aggregate("parts", zero, _merge)
    return merged.select(F.col("key").alias(key), total["n"].alias("rows"),
                         total["longest"].alias("longest_run"),
                         total["trail"].alias("trailing_run"))
