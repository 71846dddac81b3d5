"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has a codebook of its own, and the nearest entries of
both name the vector's cell in their product grid. A search visits cells in
the order of how far they are beyond the borders of the vector's own, the sum
over both halves, until the target recall: a vector at the least similarity
lies a known distance away, of which in many dimensions only a small part
points across any given border. Vectors met in the visited cells are verified
by their exact cosine.

Equal vectors are one class, so copies cost nothing further. Every pair of
cells is visited from one side only. Full cells are compared in blocks of
bounded size, each a task's small matrix product, which returns counts and one
link per vector instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.stages import stored
from markbook.operators.components import linked

#: Vectors that the codebooks are fitted on at most; all are indexed.
SAMPLE = 10_000
#: Vectors on each side of a block.
BLOCK = 1500


@dataclass(frozen=True)
class MultiIndex:
    """``books``: the codebooks of both halves; ``reach``: how far beyond
    borders a search goes."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    @staticmethod
    def fit(sample: np.ndarray, cosine: float, recall: float, entries: int, seed: int = 5) -> MultiIndex:
        """From unit vectors, one a row."""
        rng, books, half = np.random.default_rng(seed), [], -(-sample.shape[1] // 2)
        for part in (sample[:, :half], sample[:, half:]):
            book = part[rng.choice(len(part), min(entries, len(part)), replace=False)]
            for _ in range(15):
                nearest = _distances(part, book).argmin(axis=1)
                book = np.stack([part[nearest == i].mean(axis=0) if (nearest == i).any() else book[i]
                                 for i in range(len(book))])
            books.append(book)
        apart = np.sqrt(2 - 2 * cosine)
        across = NormalDist().inv_cdf((1 + recall) / 2) / np.sqrt(max(1, sample.shape[1]))
        return MultiIndex(tuple(books), float(apart * min(1, across)))

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own cell; then all visits as rows and cells."""
        half, own, beyond = self.books[0].shape[1], [], []
        for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books):
            far = _distances(part, book)
            nearest = far.argmin(axis=1)
            apart = np.sqrt(_distances(book, book))[nearest]
            border = (far - far.min(axis=1, keepdims=True)) / (2 * np.where(apart > 0, apart, 1))
            own.append(nearest)
            beyond.append(border ** 2)
        first, second = (np.argsort(b, axis=1, kind="stable") for b in beyond)
        one, two = (np.take_along_axis(b, order, axis=1) for b, order in zip(beyond, (first, second)))
        rows, cells, width = [], [], len(self.books[1])
        for i in range(one.shape[1]):  # both lists ascend, so most vectors are done after a few steps
            within = one[:, i, None] + two <= self.reach ** 2 + 1e-12
            if not within.any():
                break
            row, j = np.nonzero(within)
            rows.append(row)
            cells.append(first[row, i] * width + second[row, j])
        return own[0] * width + own[1], np.concatenate(rows), np.concatenate(cells)


def _distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries."""
    return np.maximum(0, (rows ** 2).sum(axis=1)[:, None] + (book ** 2).sum(axis=1) - 2 * rows @ book.T)


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length 1, in double precision, with zeros up to ``width``."""
    sizes = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very large or small numbers
    return out / np.sqrt((out ** 2).sum(axis=1, keepdims=True))


def _linked_block(table: pa.Table, width: int, cosine: float) -> pa.Table:
    """Links between the two sides of a block, or within its only one: per
    vector their number, copies counted, and the smallest id that it reaches."""
    table = table.combine_chunks()
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    units = _units(table["vector"].chunk(0), width)
    left = table["left"].to_numpy(zero_copy_only=False).astype(bool)
    if left.all():  # a block against itself
        near = units @ units.T >= cosine
        np.fill_diagonal(near, False)
    else:
        near = np.zeros((len(ids), len(ids)), bool)
        near[np.ix_(left, ~left)] = units[left] @ units[~left].T >= cosine
        near |= near.T
    some = near.any(axis=1)
    near, ids, counts = near[np.ix_(some, some)], ids[some], (near[some] @ copies if some.any() else ids[:0])
    roots = ids.copy()
    while len(ids):
        lower = np.minimum(roots, np.where(near, roots, np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            break
        roots = lower
    return pa.table({"id": ids, "links": counts.astype(np.int64), "root": roots})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999, entries: int = 16,
                           id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label") -> DataFrame:
    """One row for each row: its id, ``n_links`` (other rows with the same
    label and at least that cosine), ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether it is its own).

    Vectors that are null, empty, zero, or hold nulls or non-finite numbers
    link with nothing, nor do rows without label or id, nor vectors of
    different lengths. Rows with the same id are one node, with all its links.
    """
    number = F.col(vector_column)
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(number, lambda x: x != 0), F.lit(False))
    usable = usable & F.col(label_column).isNotNull() & F.col(id_column).isNotNull()
    rows = vectors.select(F.col(id_column).cast("long").alias("own"), F.when(usable, F.col(label_column)).alias("label"),
                          F.when(usable, number).alias("vector"))
    classes = stored(rows.where("vector is not null").groupBy("label", "vector")
                         .agg(F.min("own").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    width = classes.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return vectors.select(F.col(id_column), F.lit(0).cast("long").alias("n_links"),
                              F.col(id_column).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    index = MultiIndex.fit(_units(sample, width), cosine, recall, entries)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own, row, cell = index.visits(_units(batch.column(batch.schema.get_field_index("vector")), width))
            once = cell >= own[row]
            taken = batch.take(pa.array(row[once]))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell[once]), pa.array(cell[once] == own[row[once]])],
                                             names=[*batch.schema.names, "cell", "member"])

    schema = classes.select("*", F.lit(0).cast("long").alias("cell"), F.lit(True).alias("member")).schema
    visits = stored(classes.mapInArrow(placed, schema).withColumn("size", F.size("vector")), "vector-cells")
    cell = ["label", "size", "cell"]
    blocks = visits.groupBy(*cell).agg(
        F.ceil(F.count_if("member") / BLOCK).alias("members"), F.ceil(F.count_if(~F.col("member")) / BLOCK).alias("visitors")
    ).where("members > 0")
    # blocks of a cell's members are numbered from 0, those of its visitors go on from there
    within = F.when(F.col("member"), F.pmod(F.xxhash64("id"), F.col("members"))).otherwise(
        F.col("members") + F.pmod(F.xxhash64("id"), F.greatest("visitors", F.lit(1))))
    numbered = visits.join(blocks, cell).withColumn("block", within)
    as_left = numbered.select("*", F.col("block").alias("a"), F.explode(F.sequence(
        F.lit(0).cast("long"), F.least("block", F.col("members") - 1))).alias("b"), F.lit(True).alias("left"))
    last = F.col("members") + F.col("visitors") - 1
    as_right = numbered.where(F.col("member") & (F.col("block") < last)).select(
        "*", F.explode(F.sequence(F.col("block") + 1, last)).alias("a"), F.col("block").alias("b"), F.lit(False).alias("left"))
    found = stored(as_left.unionByName(as_right).select(*cell, "a", "b", "left", "id", "copies", "vector")
                          .groupBy(*cell, "a", "b").applyInArrow(
                              lambda table: _linked_block(table, width, cosine) if _has_pairs(table) else _NONE,
                              "id long, links long, root long"), "vector-links")
    components = linked(found, "id", "root").withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(counts, "id", "left").join(components, "id", "left")
                    .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
                .select(F.col("own").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component_id", "own").alias("component_id"))
                .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


_NONE = pa.table({name: pa.array([], pa.int64()) for name in ("id", "links", "root")})


def _has_pairs(table: pa.Table) -> bool:
    """Whether there is something to compare: a block of members against
    itself, or two blocks that both have rows."""
    return len(table) > 1 and (table["a"][0].as_py() == table["b"][0].as_py() or len(table["left"].unique()) == 2)
