"""Prefix hashes against slices of the texts, and edits of whole tables."""

import hashlib
import random

from pyspark.sql import functions as F

from markbook.llm.fingerprints import PrefixHashes, fingerprint_edits, likeness


def test_spans_and_common_extensions_match_slices():
    rng = random.Random(3)
    a = "".join(rng.choice("abé😀") for _ in range(9000))
    b = a[:5000] + "!" + a[5000:]
    ha, hb = PrefixHashes(a), PrefixHashes(b)
    for _ in range(300):
        i, j, n = rng.randrange(9000), rng.randrange(9000), rng.randrange(6)
        assert (ha.span(i, min(i + n, 9000)) == hb.span(j, min(j + n, 9001))) == (a[i:i + n] == b[j:j + n])
    assert ha.common_extension(0, hb, 0) == 5000 and ha.common_extension(5000, hb, 5001) == 4000
    assert ha.spans(24)[4100] == ha.span(4100, 4124)[0]
    assert PrefixHashes("").span(0, 0) == (0, 0) and PrefixHashes("").common_extension(0, ha, 0) == 0


def by_hand(rows: list[tuple]) -> dict:
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    out = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, half = text or "", len(text or "") // 2
        out.append((i, len(text), hashlib.sha256((text[:len(text) - half] + (following or "")[:half]).encode()).hexdigest()))
    return sorted(out, key=str)


def test_edits_match_slices(corpus):
    rng = random.Random(5)
    rows = [(i * 7, " ".join(rng.choice(["alpha", "ß", "gamma", "δ"]) for _ in range(rng.randrange(90)))) for i in range(90)]
    rows += [(None, "no id"), (None, None), (70, "same id"), (70, "same id"), (1, ""), (2, None), (3, "long " * 60_000)]
    for some in (rows, rows[:1], rows[:2]):
        got = fingerprint_edits(corpus(some)).collect()
        assert sorted(((r[0], r["n_chars"], r["edited_sha256"]) for r in got), key=str) == by_hand(some)
    assert fingerprint_edits(corpus(rows).where("false")).count() == 0


def test_likeness(corpus):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(3000)) for _ in range(30)] + ["same"] * 2
    rows = {r["doc_id"]: r for r in fingerprint_edits(corpus(texts).withColumn("block", F.lit(1))).collect()}
    assert all(0.25 < rows[i]["near_edited"] < 0.75 and rows[i]["near_next"] < 0.05 for i in range(29))
    assert all(1500 <= rows[i]["unchanged"] < 1510 for i in range(29))
    assert rows[30]["fingerprint"] == rows[31]["fingerprint"] and rows[30]["near_next"] == 1
    assert likeness(PrefixHashes("").fingerprint(), PrefixHashes("x").fingerprint()) == 0


def part_shared(a: str, b: str, length: int) -> float:
    """What likeness estimates, from all spans of both texts."""
    x, y = ({t[i:i + length] for i in range(max(1, len(t) - length + 1))} for t in (a, b))
    return 2 * len(x & y) / (len(x | y) + len(x & y))


def test_likeness_of_short_texts():
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    for size in (12, 20, 30, 46, 60, 100, 200, 399, 400, 500):
        scores = []
        for _ in range(30):
            text, other = (" ".join(rng.choices(words, k=size))[:size] for _ in range(2))
            edited = text[:size - size // 2] + other[:size // 2]
            prints = [PrefixHashes(t).fingerprint() for t in (text, edited, other)]
            scores.append((likeness(*prints[:2]), likeness(prints[0], prints[2])))
            if size <= 30:  # all spans are in the sample
                assert abs(scores[-1][0] - part_shared(text, edited, 4)) < 1e-9
        near, far = zip(*scores)
        assert min(near) > 0.15 and sum(near) / 30 > 0.25 and sum(far) / 30 < 0.1, size
