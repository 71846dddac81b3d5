"""Rows laid out in ascending order of an id, in blocks.

Split points come from approximate quantiles, so blocks hold about equally
many rows, each block is one partition sorted by id, and block after block the
rows are in order. Rows with equal ids stay in one block, in the order of the
text column given. Null ids come first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST = np.iinfo(np.int64).min


def in_blocks(df: DataFrame, id_column: str, text_column: str, with_next: bool = False) -> DataFrame:
    """``df`` with the columns ``block`` and ``borrowed`` in front, in as many
    blocks as the session has shuffle partitions.

    ``with_next`` ends each block with a copy of the rows that follow it, at
    least one, marked ``borrowed``; after the last rows follow the first."""
    spark = df.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(_FIRST))
    parts = F.array(*[F.lit(i / blocks) for i in range(1, blocks)]) if blocks > 1 else F.array(F.lit(0.5))
    found = df.select(F.percentile_approx(order, parts, 20 * blocks)).first()[0]
    splits = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splits, ids.to_numpy(), "right").astype(np.int32))

    before: dict[int, int] = {}
    if with_next:
        # one row for each block that has rows
        firsts = df.select(order.alias("o")).groupBy(block_of("o").alias("b")).agg(F.min("o").alias("o")).collect()
        firsts.sort()
        before = {row["o"]: firsts[i - 1]["b"] for i, row in enumerate(firsts)}

    @F.pandas_udf("array<struct<block:int,borrowed:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(splits, ids.to_numpy(), "right")
        return pd.Series([[{"block": b, "borrowed": False}]
                          + ([{"block": before[i], "borrowed": True}] if i in before else [])
                          for i, b in zip(ids.tolist(), own.tolist())])

    return (df.withColumn("place", F.explode(places(order)))
              .select("place.block", "place.borrowed", *[F.col(c) for c in df.columns])
              .repartitionById(len(splits) + 1, F.col("block"))
              .sortWithinPartitions("borrowed", order, text_column))
