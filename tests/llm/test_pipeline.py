"""Each stage of the corpus pipeline keeps the right documents, and all their columns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from tests.conftest import data_root

# made up for the tests
WORDS = [f"word{i}" for i in range(400)]
OWN = {"n_lines": "a", "n_dropped": "b", "topic": "c", "probability": "d", "selected": "e", "score": "f", "gap": "g", "tokens": "h"}


@pytest.fixture
def docs(corpus):
    def made(rows):
        return corpus(rows).withColumns({name: F.lit(value) for name, value in OWN.items()})

    return made


def rows_of(df) -> dict:
    rows = df.collect()
    assert all(r[name] == value for r in rows for name, value in OWN.items())
    return {r["doc_id"]: r["text"] for r in rows}


def test_toxic_documents_go(spark, docs):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    texts = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id").select("doc_id", "text", "toxic")
    rows = [(r["doc_id"], r["text"]) for r in texts.collect()] + [(-1, None), (-2, "")]
    given = docs(rows)
    kept = rows_of(P.drop_toxic(spark, given, folder))
    toxic = {r["doc_id"] for r in texts.where("toxic = 1").collect()}
    clean = {i for i, _ in rows} - toxic
    assert len(toxic - set(kept)) > 0.8 * len(toxic) and len(clean & set(kept)) > 0.95 * len(clean) and {-1, -2} <= set(kept)


def test_shared_lines_go(spark, docs, sf_small):
    notice = "This made-up notice stands below every one of these texts."
    rows = [(i, f"text {i}\n{notice}") for i in range(6)] + [(9, None), (10, "")]
    got = P.drop_shared_lines(spark, docs(rows), sf_small)
    assert rows_of(got) == {i: f"text {i}" for i in range(5)} | {5: rows[5][1], 9: "", 10: ""}
    assert {r["n_chars"] for r in got.where("doc_id < 5").collect()} == {6}
    assert P.drop_shared_lines(spark, docs(rows).where("false"), sf_small).count() == 0


def test_one_of_each_group_stays(spark, docs, sf_small):
    long = " ".join(WORDS[:200])
    rows = [(3, long), (5, long + " end"), (7, long), (8, " ".join(WORDS[200:])), (8, " ".join(WORDS[200:])), (9, None), (10, ""),
            (None, "one of its own kind, this text has no id"), (None, "one of its own kind, this text has no id")]
    got = P.drop_near_duplicates(spark, docs(rows), sf_small)
    assert sorted(r["doc_id"] or 0 for r in got.collect()) == [0, 3, 8, 9, 10]
    assert rows_of(got)[3] == long and got.columns == docs(rows).columns


def test_some_documents_are_drawn(spark, docs, sf_small):
    rows = [(i, f"{WORDS[i % 9]} {WORDS[i]}") for i in range(300)] + [(500, None), (501, "")]
    drawn = rows_of(P.mix(spark, docs(rows), sf_small))
    assert 200 < len(drawn) < 280 and drawn.items() <= dict(rows).items()
    assert P.mix(spark, docs(rows).where("false"), sf_small).count() == 0


def test_all_stages_in_a_row(spark, sf_small):
    whole = spark.read.parquet(f"{sf_small}/documents.parquet")
    got = P.run(spark, sf_small)
    assert got.columns[:len(whole.columns)] == whole.columns and 0 < got.count() < whole.count()
    assert got.where("n_pieces <> size(piece_ids) or not agrees").count() == 0
    assert [name for name, _ in P.STAGES] == ["toxicity", "line dedup", "near-duplicates", "mixing", "pieces"]
