"""Texts are cut at the right units and can be put together again."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from markbook.llm.fill_middle import STRIDE, UnitList, restored, with_missing_middles

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(i: int, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digits = hashlib.sha256(f"42:{i}".encode()).hexdigest()
    h = [int(digits[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(alphabet="ab \t\né 😀", max_size=400))
def test_every_rank_is_found(text):
    units = UnitList(text)
    places = [0]
    for unit in UNIT.findall(text):
        places.append(places[-1] + len(unit))
    assert len(units) == len(places) - 1
    assert [units.place(rank) for rank in range(len(places))] == places


def test_long_texts_have_several_lanes():
    units = UnitList("wörd " * 40_000)
    assert len(units) == 40_001 and len(units.lanes) == 3 and len(units.lanes[-1]) <= STRIDE
    assert units.place(33_333) == 33_333 * 5 - 1 and units.place(40_001) == 200_000


def test_matches_cuts_by_hand_and_restores(corpus):
    rows = list(enumerate([None, "", " ", "word", "a <S> b", " outer  space\n\n", "naïve 😀 text here ",
                           "long " * 5_000] + [f"text number {i} of many, é\tand more" for i in range(200)]))
    done = with_missing_middles(corpus(rows)).withColumn("again", restored(F.col("output"), F.col("form")))
    got = {r["doc_id"]: r for r in done.collect()}
    new = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    assert {i: tuple(r[c] for c in new) for i, r in got.items()} == {i: by_hand(i, t) for i, t in rows}
    assert all(got[i]["again"] == (t or "") for i, t in rows)
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}


def test_no_rows_null_ids_repeated_rows_and_clashing_columns(spark, corpus):
    docs = corpus(["some words to cut"]).withColumn("form", F.lit(1)).withColumn("units", F.lit("mine"))
    assert with_missing_middles(docs.where("false")).count() == 0
    first, second = with_missing_middles(docs.unionAll(docs)).collect()
    assert first == second and first["units"] == "mine"
    assert with_missing_middles(docs.withColumn("doc_id", F.lit(None).cast("long"))).first()["n_units"] == 4
