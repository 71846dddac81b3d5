"""Shared lines go from all documents but the last that holds them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from markbook.llm.columns import SLICE_BYTES
from markbook.llm.lines import _small, without_shared_lines
from markbook.llm.perfect_hash import PerfectHash

SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def by_hand(rows: list[tuple], min_documents: int, min_chars: int) -> dict:
    holders: dict[str, set] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents
                or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def result(df) -> dict:
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in df.collect()}


def test_matches_a_count_by_hand(corpus):
    notice = "All rights reserved by the makers of this made-up notice."
    accents = "é" * 12
    rows = [(i, t) for i, t in enumerate([
        notice, f"  {notice.upper()}\r\nown line {accents}", f"{notice}\n{notice}\nx", None, "", "\n\n",
        f"a\n{notice}\t", f"{accents}\n{notice}", f"{accents}\n{notice} but longer", accents, accents, accents,
        "word " * 50_000 + "\n" + notice])]
    got = result(without_shared_lines(corpus(rows), min_documents=5, min_chars=12))
    assert got == by_hand(rows, 5, 12)
    assert got[1][:2] == (2, 1) and got[12][1] == 0


def test_length_counts_code_points_after_stripping(corpus):
    rows = [(i, "ä" * 39 + " " * 9) for i in range(6)] + [(i, "ä" * 40) for i in range(6, 12)]
    got = result(without_shared_lines(corpus(rows)))
    assert [got[i][1] for i in range(12)] == [0] * 6 + [1] * 5 + [0]


def test_no_rows_and_clashing_columns(spark, corpus):
    docs = corpus(["a line that stands alone"]).withColumn("n_dropped", F.lit("mine")).withColumn("last", F.lit(1))
    assert without_shared_lines(docs.where("false")).count() == 0
    row = without_shared_lines(docs).first()
    assert row["n_dropped"] == 0 and row["last"] == 1


def test_perfect_hash_numbers_every_key_once():
    high, low = np.random.default_rng(1).integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    high[:9] = 5  # keys may agree in one half
    index = PerfectHash.build(high, low)
    assert sorted(index.numbers(high, low)) == list(range(20_000))
    assert PerfectHash.build(high[:0], low[:0]).numbers(high[:3], low[:3]).tolist() == [-1] * 3


def test_lines_are_worked_on_in_small_batches():
    batch = pa.record_batch({"doc_id": range(600), "text": [f"{i:09d}\n" * 1000 for i in range(600)]})
    parts = list(_small([batch], 1))
    assert max(part.column(1).nbytes for part in parts) <= SLICE_BYTES + 10_000
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
