"""Near-duplicate groups against all pairs compared by hand."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from markbook.llm import near_duplicates as module
from markbook.llm.columns import texts
from markbook.llm.near_duplicates import POSITIONS, near_duplicates, super_min_hash
from markbook.llm.shingles import ShingleSets


def shingles(text: str | None, words: int) -> set:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def by_hand(rows: dict, words: int) -> dict:
    sets = {i: shingles(t, words) for i, t in rows.items()}
    group = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 80 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in rows}


def varied(rng: random.Random, words: list[str], changes: int) -> str:
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("words", [4, 5])
def test_matches_all_pairs(corpus, words):
    rng = random.Random(words)
    rows = [None, "", " \n\t", "One", "one ", "one two", "One\vTWO", "É one", "é one", "x" * 500, "x" * 500]
    for size in (12, 60, 200):
        base = [f"v{rng.randrange(10**6)}" for _ in range(size)]
        # a chain: each text differs a little more from the first
        chain = list(base)
        for _ in range(12):
            chain[rng.randrange(size)] = f"c{rng.randrange(10**6)}"
            rows.append(" ".join(chain))
        rows += [varied(rng, base, c) for c in (0, 0, 1, 1, 2, 3, 5, 8)]
    rng.shuffle(rows)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_duplicates(corpus(rows), words=words).collect()}
    assert got == by_hand(dict(enumerate(rows)), words)


def test_strays_of_a_large_group(corpus, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 7)
    rng = random.Random(1)
    base = [f"v{i}" for i in range(120)]
    rows = [varied(rng, base, rng.choice([1, 2, 3, 4, 6])) for _ in range(120)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_duplicates(corpus(rows), words=4).collect()}
    want = by_hand(dict(enumerate(rows)), 4)
    assert got == want and 1 < sum(kept for _, _, kept in want.values()) < 110


def test_no_rows_repeated_and_missing_ids(corpus):
    docs = corpus([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "alone here"), (None, None)])
    docs = docs.withColumn("bands", F.lit(1)).withColumn("component_id", F.lit(2))
    got = sorted(map(tuple, near_duplicates(docs).select("doc_id", "component_id", "kept").collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (None, 1, False), (None, None, True), (None, None, True)]
    assert near_duplicates(docs.where("false")).count() == 0


def test_very_long_text(corpus):
    long = " ".join(str(i) for i in range(300_000))
    got = near_duplicates(corpus([long, long + " more", "short"])).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == [0, 0, 2] and got[0]["n_shingles"] == 299_996


def test_signatures_estimate_similarity():
    words = [str(i) for i in range(3000)]
    sets = ShingleSets.of(texts(pa.array([" ".join(words[:2000]), " ".join(words[500:2500]), "a b"])), 1)
    rows = super_min_hash(sets)
    assert rows.shape == (3, POSITIONS)
    assert abs((rows[0] == rows[1]).mean() - 1500 / 2500) < 0.15
    # one element ranks every position differently
    one = super_min_hash(ShingleSets.of(texts(pa.array(["a"])), 1))[0] >> np.uint64(48)
    assert sorted(one.tolist()) == list(range(POSITIONS))
