"""Removal of lines that many documents share.

One pass counts, for the hash of each long line, the documents that hold it
and the last of them. Only lines held by enough documents can ever be removed,
so only these are indexed: in shards of bounded size, each a minimal perfect
hash over its line hashes with arrays of fingerprints, document counts and
last documents, about 30 bytes a line however long it is. A second pass over
the documents probes the arrays; lines are never joined with lines.

Shards are a table in the job's shared folder. A worker loads those that its
lines need and keeps a bounded number of them. A line is known by 128 bits of
hash: 64 choose its shard and place together with the others, which are its
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.columns import slices, texts
from markbook.llm.perfect_hash import PerfectHash
from markbook.llm.shared_files import exists, read_table
from markbook.session import new_run_dir

#: Lines in a shard, about; a shard takes 2 MB.
SHARD_LINES = 50_000
#: Shards that a worker keeps in memory.
KEPT_SHARDS = 32

_SPACE = b" \t\n\x0b\x0c\r"
_NO_ID = np.iinfo(np.int64).min
_SHARD_SCHEMA = "shard long, sizes binary, bits binary, fingerprints binary, documents binary, last binary"


def line_keys(text: str, min_chars: int) -> tuple[list[int], list[bytes]]:
    """Places and 128-bit hashes of the text's lines of at least ``min_chars``
    code points, outer white space and the case of A to Z aside."""
    places, keys = [], []
    for place, line in enumerate(text.split("\n")):
        if len(line) >= min_chars:
            key = line.encode().strip(_SPACE).lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                places.append(place)
                keys.append(xxhash.xxh3_128_digest(key))
    return places, keys


def _halves(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    return both[:, 0].copy(), both[:, 1].copy()


def _ids(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(column)).cast(pa.int64()).fill_null(_NO_ID).to_numpy()


def _small(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches with little text in ``column``: lines
    take many times the memory of their text while they are worked on, and
    workers keep what they once took."""
    for batch in batches:
        for start, end in slices(texts(batch.column(column))):
            yield batch.slice(start, end - start)


def shared_lines(documents: DataFrame, id_column: str, text_column: str, min_documents: int,
                 min_chars: int) -> DataFrame:
    """Hashes (high, low) of the lines that at least ``min_documents`` rows
    hold, with that number and the largest id among them."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, 1):
            owners, keys = [], []
            for i, text in zip(_ids(batch, id_column), texts(batch.column(1))):
                own = set(line_keys(text.as_py(), min_chars)[1])
                keys.extend(own)
                owners.extend([i] * len(own))
            if keys:
                high, low = _halves(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(owners, pa.int64())],
                    names=["high", "low", "owner"])

    rows = documents.select(id_column, text_column).mapInArrow(hashed, "high long, low long, owner long")
    return (rows.groupBy("high", "low").agg(F.count(F.lit(1)).alias("documents"), F.max("owner").alias("last"))
                .where(F.col("documents") >= min_documents))


def _shard(rows: pd.DataFrame) -> pd.DataFrame:
    high, low = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("high", "low"))
    index = PerfectHash.build(high, low)
    order = np.argsort(index.numbers(high, low))
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1], "sizes": [np.array(index.sizes, np.int64).tobytes()],
        "bits": [np.packbits(index.bits).tobytes()], "fingerprints": [low[order].tobytes()],
        "documents": [rows["documents"].to_numpy(np.int64)[order].tobytes()],
        "last": [rows["last"].to_numpy(np.int64)[order].tobytes()]})


class LineIndex:
    """The shards under ``folder``, to be probed from any task."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards

    @staticmethod
    def build(shared: DataFrame) -> LineIndex:
        spark = shared.sparkSession
        counted = f"{new_run_dir(spark, 'shared-lines')}/counts"
        shared.write.parquet(counted)
        rows = spark.read.parquet(counted)
        shards = rows.count() // SHARD_LINES + 1
        folder = f"{new_run_dir(spark, 'shared-lines')}/index"
        (rows.withColumn("shard", F.pmod("high", F.lit(shards)))
             .groupBy("shard").applyInPandas(_shard, _SHARD_SCHEMA)
             .withColumn("of", F.col("shard")).write.partitionBy("of").parquet(folder))
        return LineIndex(folder, shards)

    def last_document(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are indexed, and the largest id holding the line."""
        found, last = np.zeros(len(high), bool), np.full(len(high), _NO_ID)
        # as the shard was chosen: a remainder of the signed number, 0 or more
        of = high.view(np.int64) % self.shards
        order = np.argsort(of, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(of[order])) + 1):
            if len(at) and (shard := _load(self.folder, int(of[at[0]]))):
                index, fingerprints, owners = shard
                number = index.numbers(high[at], low[at])
                hit = (number >= 0) & (fingerprints[number] == low[at])
                found[at], last[at[hit]] = hit, owners[number[hit]]
        return found, last


@lru_cache(maxsize=KEPT_SHARDS)
def _load(folder: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray] | None:
    path = f"{folder}/of={shard}"
    if not exists(path):
        return None
    row = read_table(path).to_pylist()[0]
    sizes = tuple(np.frombuffer(row["sizes"], np.int64).tolist())
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
    return (PerfectHash.of(sizes, bits), np.frombuffer(row["fingerprints"], np.uint64),
            np.frombuffer(row["last"], np.int64))


def without_shared_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         min_documents: int = 5, min_chars: int = 40) -> DataFrame:
    """``documents`` with the lines taken out of ``text`` that at least
    ``min_documents`` rows hold, except in the row with the largest id among
    them, and the columns ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without outer white space and with A to Z in lower
    case; shorter ones than ``min_chars`` code points always stay. A null text
    counts as an empty one, which is one empty line. Rows that share the
    largest id all keep the line; a null id counts as the smallest. Other
    columns stay as they are; those called as the new ones are replaced.
    """
    kept = documents.drop("n_lines", "n_dropped")
    schema = kept.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    index = LineIndex.build(shared_lines(documents, id_column, text_column, min_documents, min_chars))
    at = kept.columns.index(text_column)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, at):
            column = texts(batch.column(at)).to_pylist()
            places, keys = zip(*(line_keys(text, min_chars) for text in column))
            rows = np.repeat(np.arange(len(column)), [len(p) for p in places])
            high, low = _halves([k for own in keys for k in own])
            found, last = index.last_document(high, low)
            drop = found & (last != _ids(batch, id_column)[rows])
            dropped: dict[int, set[int]] = {}
            flat = [p for own in places for p in own]
            for i in np.flatnonzero(drop):
                dropped.setdefault(int(rows[i]), set()).add(flat[i])
            counts = [text.count("\n") + 1 for text in column]
            for row, gone in dropped.items():
                column[row] = "\n".join(x for i, x in enumerate(column[row].split("\n")) if i not in gone)
            columns = list(batch.columns)
            columns[at] = pa.array(column, columns[at].type)
            n_dropped = [len(dropped.get(i, ())) for i in range(len(column))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             names=[*batch.schema.names, "n_lines", "n_dropped"])

    return kept.mapInArrow(cleaned, schema)
