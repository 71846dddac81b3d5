"""Removal of passages that documents with smaller ids hold already.

A byte goes when some string of 50 bytes that covers it also begins in a
document with a smaller id. Documents are judged as they came, so the order of
work doesn't matter. The work takes four steps over all texts:

1. Texts are cut at anchors (see ``anchors``). Only stretches whose anchor
   occurs in several documents can hold a repeated string.
2. These stretches, whole texts no longer, are sent to a task by their anchor,
   where all equal strings meet.
   Where an anchor has very many stretches, as at the edges of a line that many
   documents share, each of their windows is sent on its own, by its hash.
3. Each task indexes its stretches with a suffix index (see
   ``collection_index``), a few anchors at a time, and finds for each string
   the smallest document that holds it.
4. The repeated bytes are cut out of the texts.

Before anything is sent, each batch of documents keeps only the first holder of
what it has several times, so a passage that a third of all documents share
arrives once for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.anchors import WIDTH, Stretches
from markbook.llm.collection_index import equal_windows
from markbook.llm.columns import byte_view, mixed, slices, texts

#: Stretches that are indexed together, about.
TOGETHER = 800
#: An anchor with more stretches than this is crowded: its windows are dealt one
#: by one, so that no index grows with the number of documents.
CROWD = 20_000
#: Windows that are dealt one by one are cut out so many at a time, about.
AT_ONCE = 1 << 17

_NO_ID = np.iinfo(np.int64).min
_HELD = pa.schema([("id", pa.int64()), ("anchor", pa.int64())])
_COUNTED = _HELD.append(pa.field("stretches", pa.int64()))
_CUT = pa.schema([("id", pa.int64()), ("mark", pa.int32()), ("start", pa.int32()), ("windows", pa.int32()),
                  ("anchor", pa.int64()), ("text", pa.binary())])
_GONE = pa.schema([("id", pa.int64()), ("mark", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as out:
        out.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpacked(column: pa.Array) -> Iterator[pa.Table]:
    for data in column:
        if data.is_valid:
            yield pa.ipc.open_stream(data.as_buffer()).read_all()


def _by_bucket(open_: pa.Table, settled: pa.Table, buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of anchors: what its task has to compare, and
    what is settled and only passes through."""
    parts = []
    for table in (open_, settled):
        bucket = table["anchor"].to_numpy() % buckets
        order = np.argsort(bucket, kind="stable")
        parts.append((table.take(pa.array(order)), np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()))
    for b in range(buckets):
        cut = [table.slice(at[b], at[b + 1] - at[b]) for table, at in parts]
        if any(map(len, cut)):
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *(pa.array([_packed(t) if len(t) else None], pa.binary())
                                                                           for t in cut)], names=["bucket", "open", "settled"])


def _first_and_last(key: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the smallest and the largest id with the same key; rows
    with equal keys stand together."""
    begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[begins, len(key)])
    return tuple(np.repeat(f.reduceat(ids, begins), sizes) if len(key) else ids for f in (np.minimum, np.maximum))


def _signless(anchor: np.ndarray) -> np.ndarray:
    """Anchors from 0 on; the complement of one stands for a crowded anchor."""
    return (anchor & np.uint64(np.iinfo(np.int64).max)).view(np.int64)


def _anchored(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, column, found = batch.column(0).to_numpy(), texts(batch.column(1)), []
        for start, end in slices(column):
            cut = Stretches.of(column.slice(start, end - start))
            found.append(np.stack([_signless(cut.anchor), ids[start + cut.row]]))
        anchor, own = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        order = np.lexsort((own, anchor))
        anchor, own = anchor[order], own[order]
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (own[1:] != own[:-1])][:len(own)]
        stretches = np.diff(np.r_[np.flatnonzero(new), len(own)])
        anchor, own = anchor[new], own[new]
        first, last = _first_and_last(anchor, own)
        # the first holder brings the number of all stretches in the batch
        begins = np.flatnonzero(own == first)
        counted = np.zeros(len(own), np.int64)
        counted[begins] = np.add.reduceat(stretches, begins) if len(begins) else 0
        # two holders tell the anchor's task that it is shared; the others know already
        sent = (own == first) | (own == last)
        back = np.argsort(own[sent], kind="stable")  # ids in order compress well
        yield from _by_bucket(pa.table([own[sent][back], anchor[sent][back], counted[sent][back]], schema=_COUNTED),
                              pa.table([own[~sent], anchor[~sent]], schema=_HELD), buckets)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, anchor) of all anchors that several documents hold; of crowded
    anchors the complement."""
    tables, settled = [], []
    for batch in batches:
        tables += _unpacked(batch.column(1))
        settled += [data for data in batch.column(2).to_pylist() if data]  # packed until all are counted
    if not tables:
        return
    table = pa.concat_tables(tables)
    order = np.argsort(table["anchor"].to_numpy())
    own, anchor, stretches = (c.to_numpy()[order] for c in table.columns)
    first, last = _first_and_last(anchor, own)
    begins = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    crowded = anchor[begins][np.add.reduceat(stretches, begins) > CROWD]
    told = lambda own, anchor: pa.table([own, np.where(np.isin(anchor, crowded), ~anchor, anchor)], schema=_HELD).to_batches()
    yield from told(own[first < last], anchor[first < last])
    for data in settled:
        for rows in _unpacked(pa.array([data], pa.binary())):
            yield from told(rows["id"].to_numpy(), rows["anchor"].to_numpy())


def _marks(column: pa.LargeStringArray) -> np.ndarray:
    """Tells texts of rows with the same id apart."""
    return np.array([xxhash.xxh32_intdigest(t.as_buffer()) for t in column], np.uint32).view(np.int32)


def _one_by_one(table: pa.Table) -> Iterator[pa.Table]:
    """The windows of the stretches, each as a stretch whose anchor is its hash."""
    ends = np.cumsum(table["windows"].to_numpy())
    edges = np.flatnonzero(np.diff(ends // AT_ONCE, prepend=0)) + 1
    for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(table)]):
        part = table.slice(begin, end - begin).combine_chunks()
        if not len(part):
            continue
        text = part["text"].combine_chunks().cast(pa.large_binary())
        data, offsets = byte_view(text)
        counts = part["windows"].to_numpy()
        row = np.repeat(np.arange(len(part)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        windows = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[offsets[row] + place]
        anchor = np.zeros(len(row), np.uint64)
        for at in (*range(0, WIDTH - 8, 8), WIDTH - 8):
            anchor = mixed(anchor ^ np.ascontiguousarray(windows[:, at:at + 8]).view(np.uint64)[:, 0])
        each = pa.BinaryArray.from_buffers(pa.binary(), len(row), [
            None, pa.py_buffer(np.arange(0, len(row) * WIDTH + 1, WIDTH, dtype=np.int32)), pa.py_buffer(windows)])
        yield pa.table([part["id"].to_numpy()[row], part["mark"].to_numpy()[row], (part["start"].to_numpy()[row] + place).astype(np.int32),
                        np.ones(len(row), np.int32), _signless(anchor), each], schema=_CUT)


def _held_before(table: pa.Table) -> np.ndarray:
    """Whether a smaller id of the table holds the same text."""
    own, same = table["id"].to_numpy(), table["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(same, kind="stable")
    first = np.empty_like(own)
    first[order] = _first_and_last(same[order], own[order])[0]
    return own > first


def _cut_out(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The stretches with shared anchors, as rows of (id, mark, start, windows,
    anchor, text)."""
    for batch in batches:
        ids, column, anchors = batch.column(0).to_numpy(), texts(batch.column(1)), batch.column(2)
        marks, parts, crowds = _marks(column), [], []
        for begin, end in slices(column):
            part, known = column.slice(begin, end - begin), anchors.slice(begin, end - begin)
            cut, (data, offsets) = Stretches.of(part), byte_view(part)
            held = np.repeat(np.arange(len(known)), known.value_lengths().to_numpy()).astype(np.uint64)
            shared, anchor = known.flatten().to_numpy(), _signless(cut.anchor)
            crowded = shared < 0
            wanted = mixed(np.where(crowded, ~shared, shared).view(np.uint64) + held)
            own = mixed(anchor.view(np.uint64) + cut.row.astype(np.uint64))
            take = np.isin(own, wanted)
            row, start, windows = cut.row[take], cut.start[take], cut.windows[take]
            sizes = windows + WIDTH - 1
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[row] + start - (ends - sizes), sizes)
            text = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)),
                                                                       pa.py_buffer(data[at])])
            parts.append(pa.table([ids[begin + row], marks[begin + row], start.astype(np.int32), windows.astype(np.int32),
                                   anchor[take], text], schema=_CUT))
            crowds.append(np.isin(own[take], wanted[crowded]))
        if not parts:
            continue
        table, crowd = pa.concat_tables(parts).combine_chunks(), np.concatenate(crowds)
        # what a smaller id of this batch holds just so is repeated for certain
        before = _held_before(table)
        yield from _by_bucket(table.filter(pa.array(~before & ~crowd)), table.filter(pa.array(before)).drop_columns("text"), buckets)
        for each in _one_by_one(table.filter(pa.array(~before & crowd))):
            before = _held_before(each)
            yield from _by_bucket(each.filter(pa.array(~before)), each.filter(pa.array(before)).drop_columns("text"), buckets)


def _least_holders(data: np.ndarray, begins: np.ndarray, anchor: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct stretches in the order of their anchors, and the smallest
    id that holds each: the smallest id that holds each of their windows,
    window after window; and where each stretch's windows begin."""
    counts = np.diff(begins) - WIDTH + 1
    starts = np.r_[0, np.cumsum(counts)]
    least = np.repeat(ids, counts)
    groups = np.r_[np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]), len(anchor)]
    alone = np.repeat(np.diff(groups) == 1, np.diff(groups))  # nothing to be compared with
    chosen = np.flatnonzero(~alone)
    # cut between anchors, after about TOGETHER stretches
    edge = np.flatnonzero(np.r_[True, anchor[chosen][1:] != anchor[chosen][:-1]]) if len(chosen) else chosen
    edge = edge[np.r_[True, np.diff(edge // TOGETHER) > 0]] if len(edge) else edge
    for some in np.split(chosen, edge[1:]) if len(chosen) else ():
        sizes = begins[some + 1] - begins[some]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(begins[some] - (ends - sizes), sizes)
        place, group = equal_windows(data[at], np.r_[0, ends], WIDTH)
        of = np.searchsorted(ends, place, "right")
        begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        lowest = np.repeat(np.minimum.reduceat(ids[some[of]], begin), np.diff(np.r_[begin, len(group)]))
        least[starts[some[of]] + place - (ends - sizes)[of]] = lowest
    return least, starts


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of bytes that go."""
    tables = []
    for batch in batches:
        tables += _unpacked(batch.column(1))
        for settled in _unpacked(batch.column(2)):
            end = settled["start"].to_numpy() + settled["windows"].to_numpy() + WIDTH - 1
            yield from pa.table([settled["id"], settled["mark"], settled["start"], end], schema=_GONE).to_batches()
    if not tables:
        return
    table = pa.concat_tables(tables).sort_by("anchor").combine_chunks()
    coded = table["text"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    ids, text = table["id"].to_numpy(), coded.indices.to_numpy()
    holder = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(holder, text, ids)
    anchor = np.zeros(len(holder), np.int64)
    anchor[text] = table["anchor"].to_numpy()
    data, begins = byte_view(coded.dictionary)
    least, starts = _least_holders(data, begins, anchor, holder)
    for a in range(0, len(ids), 1 << 16):
        own, kind = ids[a:a + (1 << 16)], text[a:a + (1 << 16)]
        counts = starts[kind + 1] - starts[kind]
        ends = np.cumsum(counts)
        window = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        row = np.repeat(np.arange(len(own)), counts)
        gone = least[np.repeat(starts[kind], counts) + window] < own[row]
        begin = np.flatnonzero(gone & (np.r_[True, ~gone[:-1]] | (window == 0)))
        last = np.flatnonzero(gone & (np.r_[~gone[1:], True] | (window == counts[row] - 1)))
        start = table["start"].slice(a, len(own)).to_numpy()
        part = table.slice(a, len(own)).take(pa.array(row[begin]))
        yield from pa.table([part["id"], part["mark"], (start[row[begin]] + window[begin]).astype(np.int32),
                             (start[row[last]] + window[last] + WIDTH).astype(np.int32)], schema=_GONE).to_batches()


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column, spans = texts(batch.column(1)), batch.column(2)
        own = spans.flatten()
        mark, start, end = (own.field(i).to_numpy() for i in range(3))
        cuts = np.r_[0, np.cumsum(spans.value_lengths().fill_null(0).to_numpy())].tolist()
        marks, rows = _marks(column), []
        for i, text in enumerate(column):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            mine = slice(cuts[i], cuts[i + 1])
            right = mark[mine] == marks[i]
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, start[mine][right], 1)
            np.add.at(depth, end[mine][right], -1)
            gone = np.cumsum(depth)[:-1] > 0
            rows.append((len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][:len(gone)]).sum()), data[~gone].tobytes()))
        sizes, removed, runs, kept = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row: its id, ``n_bytes`` of its text in UTF-8,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes
    that are left, which may begin or end within a character.

    A null text counts as an empty one, a null id as the smallest. Rows with
    equal ids don't count as smaller than each other.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"),
                            F.coalesce(text_column, F.lit("")).alias("text"))
    sent = "bucket int, open binary, settled binary"
    shared = (rows.mapInArrow(lambda b: _anchored(b, buckets), sent).repartitionById(buckets, F.col("bucket"))
                  .mapInArrow(_shared, "id long, anchor long").groupBy("id").agg(F.collect_list("anchor").alias("anchors")))
    gone = (rows.join(shared, "id").select("id", "text", "anchors").mapInArrow(lambda b: _cut_out(b, buckets), sent)
                .repartitionById(buckets, F.col("bucket")).mapInArrow(_repeated, "id long, mark int, start int, end int")
                .groupBy("id").agg(F.collect_list(F.struct("mark", "start", "end")).alias("spans")))
    out = rows.join(gone, "id", "left").select("id", "text", "spans").mapInArrow(
        _removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
