"""Documents as token ids in wavelet matrix files, in ascending id order.

Documents are laid out in blocks by id. The task of each block encodes its
texts in order and writes files of bounded size to shared storage, under names
of its own, so that a task that runs again disturbs nobody; the table of files
that Spark then writes names those that count.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from markbook.llm import wavelet
from markbook.llm.columns import texts
from markbook.llm.order import in_blocks
from markbook.llm.shared_files import create, open_file
from markbook.llm.stages import stored
from markbook.llm.word_encoding import WordEncoder
from markbook.session import new_run_dir

#: Ids in a file, about: the task that writes it holds them in memory.
FILE_IDS = 2_000_000

_NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class TokenFiles:
    """``files``: one row for each file, in order by (block, part), with its
    ``path``, number of ``documents`` and of ``ids``."""

    files: DataFrame

    @staticmethod
    def write(documents: DataFrame, tokenizer_file: str, end: int = 0, id_column: str = "doc_id",
              text_column: str = "text") -> TokenFiles:
        """Encode every text whole, put the id ``end`` after each, and write
        the files. A null text counts as an empty one; a null document id is
        written as the smallest number and comes first; rows with equal ids
        follow in the order of their texts. A special token's string in a text
        becomes that token, as the library does it."""
        with open(tokenizer_file) as file:
            definition = file.read()
        folder = new_run_dir(documents.sparkSession, "token-files")
        rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"),
                                F.coalesce(text_column, F.lit("")).alias("text"))
        written = in_blocks(rows, "id", "text").mapInArrow(
            lambda batches: _written(batches, definition, end, folder),
            "block int, part int, path string, documents long, ids long")
        return TokenFiles(stored(written, "token-file-list"))

    def documents(self) -> DataFrame:
        """What the files hold, read back: per document its ``id``, ``start``
        (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of
        its ids as little-endian unsigned 32-bit integers)."""
        # one row for each file of millions of ids
        files, before, rows = self.files.orderBy("block", "part").collect(), 0, []
        for file in files:
            rows.append((file["path"], before))
            before += file["ids"]
        spark = self.files.sparkSession
        placed = spark.createDataFrame(rows, "path string, before long").repartition(max(1, len(rows)))
        return placed.mapInArrow(_read, "id long, start long, n_tokens long, ids_crc32 long").withColumn(
            "id", F.when(F.col("id") != _NO_ID, F.col("id")))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """Kept by a worker from task to task, with the words that it knows. A task
    has one core, on which the library's own threads would only wait for each other."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    # byte-level vocabularies write a space as this letter
    opens = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(tokenizer.get_vocab_size())])
    return WordEncoder(lambda xs: [e.ids for e in tokenizer.encode_batch(xs, add_special_tokens=False)], opens)


def _written(batches: Iterator[pa.RecordBatch], definition: str, end: int, folder: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    digits = max(1, (len(encoder.opens) - 1).bit_length())
    kind = np.uint16 if digits <= 16 else np.uint32
    ids, owners, sizes, part, block = [], [], [], 0, 0

    def flush() -> pa.RecordBatch:
        path = f"{folder}/{block:06d}-{part:06d}-{uuid.uuid4().hex[:8]}.wvm"
        lengths = np.concatenate(sizes)
        with create(path) as out:
            wavelet.write(out, np.concatenate(ids), np.concatenate(owners), lengths, digits)
        return pa.RecordBatch.from_pylist([{"block": block, "part": part, "path": path, "documents": len(lengths),
                                            "ids": int(lengths.sum())}],
                                          pa.schema([("block", pa.int32()), ("part", pa.int32()), ("path", pa.string()),
                                                     ("documents", pa.int64()), ("ids", pa.int64())]))

    for batch in batches:
        if not len(batch):
            continue
        block = batch.column(0)[0].as_py()
        for start, stop, found, begins in encoder.batches(texts(batch.column(3))):
            ids.append(np.insert(found.astype(kind), begins[1:], kind(end)))
            owners.append(batch.column(2).slice(start, stop - start).to_numpy())
            sizes.append(np.diff(begins) + 1)
            if sum(map(len, ids)) >= FILE_IDS:
                yield flush()
                ids, owners, sizes, part = [], [], [], part + 1
    if ids:
        yield flush()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with open_file(path) as source:
                file = wavelet.WaveletFile(source)
                ids, ends = file.all().astype("<u4"), np.cumsum(file.sizes)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - file.sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.documents), pa.array(before + ends - file.sizes), pa.array(file.sizes), pa.array(sums, pa.int64())],
                names=["id", "start", "n_tokens", "ids_crc32"])
