"""Repeated passages against sets of all strings of 50 bytes."""

import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from markbook.llm import repeated_spans
from markbook.llm.repeated_spans import without_repeated_spans


def by_hand(rows: list[tuple]) -> dict:
    out, seen = {}, set()
    for i, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = [False] * len(data)
        for k, w in enumerate(windows):
            if w in seen:
                gone[k:k + 50] = [True] * 50
        seen.update(windows)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def result(df) -> dict:
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in df.collect()}


def test_matches_sets_of_strings(corpus):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioué") + rng.choice("nrst") for _ in range(rng.randrange(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (9, 12, 20, 60, 150)] + ["x" * 49, "y" * 50, "z" * 400, "ab" * 90]
    rows = [(i, " ".join(rng.choice([prose(rng.randrange(1, 30)), rng.choice(passages), rng.choice(passages)[5:]])
                         for _ in range(rng.randrange(7)))) for i in range(0, 360, 3)]
    rows += [(1, None), (2, ""), (4, passages[4]), (5, passages[4]), (7, passages[4].upper()), (None, passages[3]),
             (8, "é" * 60), (10, "x" + "é" * 60), (11, prose(40_000) + passages[4])]
    got = result(without_repeated_spans(corpus(rows).withColumn("anchors", F.lit(1))))
    want = by_hand(rows)
    assert {i: got[i][:3] for i in want} == {i: want[i][:3] for i in want}
    assert got == want and got[5][1] == got[5][0]


def test_no_rows_and_equal_ids(corpus):
    text = "a passage that two rows with the same id hold, so neither is the smaller one"
    docs = corpus([(3, text), (3, text), (3, "now " + text), (4, text)])
    got = sorted((r["doc_id"], r["n_removed"]) for r in without_repeated_spans(docs).collect())
    assert got == [(3, 0), (3, 0), (3, 0), (4, len(text))]
    assert without_repeated_spans(docs.where("false")).count() == 0


def test_a_line_that_very_many_documents_share_is_not_indexed_at_once(monkeypatch):
    rng = random.Random(4)
    line = "All rights reserved by the owners of this page and its parts."
    around = lambda: "".join(rng.choices("abcdefghij ", k=40))
    rows = [(i, around() + line + around()) for i in range(24_000)]
    together, index = [0], repeated_spans.equal_windows
    monkeypatch.setattr(repeated_spans, "equal_windows", lambda data, begins, width: together.append(len(begins)) or index(data, begins, width))
    batches = [pa.record_batch([pa.array(c) for c in zip(*rows[a:a + 5000])], ["id", "text"]) for a in range(0, len(rows), 5000)]
    anchors = defaultdict(list)
    for found in repeated_spans._shared(repeated_spans._anchored(iter(batches), 1)):
        for i, anchor in zip(*(c.to_pylist() for c in found.columns)):
            anchors[i].append(anchor)
    known = [pa.record_batch([*b.columns, pa.array([anchors[i] for i in b.column(0).to_pylist()], pa.list_(pa.int64()))],
                             ["id", "text", "anchors"]) for b in batches]
    gone = defaultdict(set)
    for spans in repeated_spans._repeated(repeated_spans._cut_out(iter(known), 1)):
        for i, _, start, end in zip(*(c.to_pylist() for c in spans.columns)):
            gone[i].update(range(start, end))
    want = by_hand(rows)
    assert {i: len(gone[i]) for i, _ in rows} == {i: w[1] for i, w in want.items()}
    assert max(together) < 21_000
