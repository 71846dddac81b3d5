"""Groups of near-duplicate texts.

Two texts are linked when their sets of word shingles share at least a given
part of their union; a group is everything that links connect.

Texts with equal sets are one class from the start, so copies cost nothing
further. Each class gets a SuperMinHash signature: every element of a set
visits the positions of the signature in an order of its own, with a rank that
rises by one from visit to visit, and each position keeps the lowest rank seen.
Since an element offers each rank once only, estimates vary less than with
independent minima, and a set is done as soon as every position holds a lower
rank than the next visit could offer. The order is an affine permutation
modulo a prime, which gives any two positions every pair of ranks equally
often, as a random permutation does.

Signatures are cut into bands; classes that agree in a band share a bucket. A
pair that shares 0.8 misses all buckets once in 30,000 times. Within a bucket
each class is first compared with one member, the hub, and then, where a bucket
still holds several groups, with another one. That joins nearly all true groups
without forming their pairs. The strays that are left are compared with all that
shared a bucket with the same hub, block by block. Every link is confirmed on
the full sets, recomputed from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.columns import mixed, slices, texts
from markbook.llm.shingles import ShingleSets, common
from markbook.llm.stages import stored
from markbook.operators.components import linked

#: Positions of a signature, a prime; 26 bands of 5 use all but one.
POSITIONS, BANDS, BAND = 131, 26, 5
#: Texts on each side of a block.
BLOCK = 200

_RANK = np.uint64(48)
_SKETCH = "n_shingles long, high long, low long, bands array<long>"


def super_min_hash(sets: ShingleSets) -> np.ndarray:
    """A row of ``POSITIONS`` for each set; equal sets have equal rows, and two
    rows agree in about the part of positions that the sets share of their
    union. The row of an empty set is all ones."""
    m = np.uint64(POSITIONS)
    out = np.full((len(sets.sizes), POSITIONS), ~np.uint64(0))
    flat = out.reshape(-1)
    values, owner = sets.values, np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    step = mixed(values ^ np.uint64(0xA5A5A5A5)) % np.uint64(POSITIONS - 1) + np.uint64(1)
    place = mixed(values + np.uint64(0x5BD1E995)) % m
    for rank in range(POSITIONS):
        lot = mixed(values + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> (np.uint64(64) - _RANK)
        np.minimum.at(flat, owner * POSITIONS + place.astype(np.int64), lot | (np.uint64(rank) << _RANK))
        open_sets = np.zeros(len(out), bool)
        rows = np.unique(owner) if rank else np.flatnonzero(sets.sizes)
        open_sets[rows] = out[rows].max(axis=1) >= np.uint64(rank + 1) << _RANK
        if not open_sets.any():
            break
        if not open_sets[rows].all():
            stay = open_sets[owner]
            values, owner, step, place = values[stay], owner[stay], step[stay], place[stay]
        place = (place + step) % m
    return out


def _bands(signatures: np.ndarray) -> np.ndarray:
    """Per row the hash of each band, told apart by its number."""
    parts = signatures[:, :BANDS * BAND].reshape(-1, BANDS, BAND)
    out = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(parts), 1), np.uint64)
    for i in range(BAND):
        out = mixed(out * np.uint64(3) + parts[:, :, i])
    return out


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = texts(batch.column(1))
        for start, end in slices(column):
            sets = ShingleSets.of(column.slice(start, end - start), words)
            some = sets.sizes > 0
            sums = np.zeros((2, len(some)), np.uint64)
            for total, salt in zip(sums, (0, 77)):
                if some.any():
                    total[some] = np.add.reduceat(mixed(sets.values + np.uint64(salt)), sets.begins[:-1][some])
            bands = _bands(super_min_hash(sets)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), pa.array(sets.sizes),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS),
                                          pa.array(bands.reshape(-1)))],
                names=["id", "n_shingles", "high", "low", "bands"])


def _compared(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hubs, others = texts(batch.column(2)), texts(batch.column(3))
        for start, end in slices(others):
            part = batch.slice(start, end - start)
            _, first, of = np.unique(part.column(0).to_numpy(), return_index=True, return_inverse=True)
            left = ShingleSets.of(hubs.take(pa.array(start + first)), words)
            right = ShingleSets.of(others.slice(start, end - start), words)
            counts = [common(left[h], right[i]) for i, h in enumerate(of.tolist())]
            shared, union = np.array(counts, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(100 * shared >= percent * union)], names=["hub", "id", "near"])


def _links_across(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links between the left and the right texts of a block: one for each
    left text and group on the right, other than its own."""
    table = table.combine_chunks()
    ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
    sets = ShingleSets.of(texts(table["text"]), words)
    codes = np.unique(sets.values, return_inverse=True)[1]
    present, found = np.zeros(len(codes) + 1, np.int64), []
    is_left = table["left"].to_numpy()
    for i in np.flatnonzero(is_left):
        own = codes[sets.begins[i]:sets.begins[i + 1]]
        present[own] = 1
        shared = np.add.reduceat(present[codes], sets.begins[:-1])  # no set here is empty
        present[own] = 0
        near = 100 * shared >= percent * (len(own) + sets.sizes - shared)
        other = np.flatnonzero(near & ~is_left & (groups != groups[i]))
        other = other[np.unique(groups[other], return_index=True)[1]]
        found += [(ids[i], ids[j], True) for j in other]
    columns = list(zip(*found)) or [[], [], []]
    return pa.table({"hub": pa.array(columns[0], table["id"].type), "id": pa.array(columns[1], table["id"].type),
                     "near": pa.array(columns[2], pa.bool_())})


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row for each row of ``documents``: its id, ``n_shingles`` (size of
    its set), ``component_id`` (the smallest id of its group) and ``kept``
    (whether it is that one).

    Null texts and texts without words have an empty set and are linked with
    nothing. Rows with the same id are one node. A null id never stands for a
    group: it has the component of its copies if there are any, else null, and
    is kept only then.
    """
    spark = documents.sparkSession
    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stored(source.mapInArrow(lambda b: _sketches(b, words), f"id {kind}, {_SKETCH}"), "shingle-sketches")
    classes = stored(rows.where("n_shingles > 0").groupBy("high", "low").agg(F.min("id").alias("member")),
                     "shingle-classes")
    members = rows.join(classes, ["high", "low"]).where("id = member")
    entries = members.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = (entries.groupBy("bucket").agg(F.min(F.struct("id", "n_shingles")).alias("hub"),
                                          F.count(F.lit(1)).alias("size")).where("size > 1"))
    shared = stored(entries.join(hubs.drop("size"), "bucket"), "shingle-buckets")
    candidates = stored(source.join(shared.select("id").distinct(), "id", "left_semi"), "near-duplicate-texts")

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs (hub, id), and whether their full sets link them."""
        full = (pairs.join(candidates.select("id", F.col("text").alias("other_text")), "id")
                     .join(candidates.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub")
                     .select("hub", "id", "hub_text", "other_text"))
        return stored(full.mapInArrow(lambda b: _compared(b, words, percent),
                                      f"hub {kind}, id {kind}, near boolean"), "near-duplicate-pairs")

    def regrouped(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """``groups`` (id, component) after joining those that pairs link."""
        of = groups.withColumnRenamed("component", "of")
        between = (pairs.where("near").join(of, "id").select("hub", F.col("of").alias("a"))
                        .join(of.withColumnRenamed("id", "hub"), "hub").select("a", F.col("of").alias("b")))
        joined = linked(between, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("whole"))
        return stored(groups.join(joined, "component", "left")
                            .select("id", F.coalesce("whole", "component").alias("component")), "near-duplicate-groups")

    def unsettled(entries: DataFrame, groups: DataFrame) -> DataFrame:
        """Entries of the buckets that hold several groups, with their groups."""
        placed = entries.join(groups, "id")
        several = (placed.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"))
                         .where("first < last").select("bucket"))
        return stored(placed.join(several, "bucket"), "near-duplicate-rest")

    def may_match(a: str, b: str) -> Column:
        """Sets whose sizes differ too much can't share enough."""
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    # with one hub for each bucket, mostly the same for all buckets of a group
    by_hub = compared(shared.where((F.col("id") != F.col("hub.id")) & may_match("n_shingles", "hub.n_shingles"))
                            .select(F.col("hub.id").alias("hub"), "id").distinct())
    groups = regrouped(shared.select("id").distinct().withColumn("component", F.col("id")), by_hub)

    # with other hubs, different ones for each bucket
    rest = unsettled(shared.select("bucket", "id", "n_shingles", F.col("hub.id").alias("hub")), groups)
    others = rest.groupBy("bucket").agg(F.min(F.struct(
        F.xxhash64("id", "bucket").alias("order"), "id", "n_shingles", "component")).alias("other"))
    by_other = compared(rest.join(others, "bucket").where(
        (F.col("component") != F.col("other.component")) & may_match("n_shingles", "other.n_shingles"))
        .select(F.col("other.id").alias("hub"), "id").distinct())
    groups = regrouped(groups, by_other)

    # What is left: strays, against all that shared a bucket with the same hub,
    # in blocks of bounded size that return links only.
    rest = (unsettled(rest.drop("component"), groups).select("hub", "id", "component").distinct()
            .join(groups.select(F.col("id").alias("hub"), F.col("component").alias("main")), "hub")
            .withColumn("stray", F.col("component") != F.col("main")))
    blocks = rest.groupBy("hub").agg(F.ceil(F.count_if("stray") / BLOCK).alias("strays"),
                                     F.ceil(F.count(F.lit(1)) / BLOCK).alias("all")).where("strays > 0")
    full = rest.join(blocks, "hub").join(candidates, "id")
    of = F.xxhash64("id")
    left = full.where("stray").select("*", F.pmod(of, "strays").alias("a"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("all") - 1)).alias("b"), F.lit(True).alias("left"))
    right = full.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("strays") - 1)).alias("a"),
                        F.pmod(of, "all").alias("b"), F.lit(False).alias("left"))
    strays = (left.unionByName(right).select("hub", "a", "b", "left", "id", "component", "text").groupBy("hub", "a", "b")
                  .applyInArrow(lambda table: _links_across(table, words, percent), f"hub {kind}, id {kind}, near boolean"))
    groups = regrouped(groups, stored(strays, "near-duplicate-strays"))

    of_class = (classes.join(groups.withColumnRenamed("id", "member"), "member", "left")
                       .select("high", "low", F.coalesce("component", "member").alias("component_id")))
    return (rows.join(of_class, ["high", "low"], "left")
                .select(F.col("id").alias(id_column), "n_shingles",
                        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
                .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
