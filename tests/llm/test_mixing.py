"""Raked weights meet all targets at once."""

import random

import pytest
from pyspark.sql import functions as F

from markbook.llm.mixing import with_mix, word_count
from markbook.llm.topics import with_topics


@pytest.fixture
def labelled(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["web", "web", "web", "books", None]), rng.choice(["en", "en", "de"]), rng.randrange(1, 50))
            for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long").repartition(3)


def shares(df, label: str, weight) -> dict:
    rows = df.groupBy(label).agg(F.sum(weight).alias("n")).collect()
    whole = sum(r["n"] for r in rows)
    return {r[label]: r["n"] / whole for r in rows}


def test_weights_meet_flattened_targets(labelled):
    mixed = with_mix(labelled.withColumn("selected", F.lit("mine")), ["source", "lang"], F.col("tokens"), power=0.5, keep=0.5)
    assert mixed.count() == 3000 and mixed.columns[-3:] == ["gap", "probability", "selected"]
    for label in ("source", "lang"):
        was = {k: v**0.5 for k, v in shares(labelled, label, F.col("tokens")).items()}
        want = {k: v / sum(was.values()) for k, v in was.items()}
        assert shares(mixed, label, F.col("tokens") * F.col("probability")) == pytest.approx(want, abs=1e-3)
        # the draw follows the weights
        assert shares(mixed.where("selected"), label, F.col("tokens")) == pytest.approx(want, abs=0.05)
    kept = mixed.agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens"), F.max("probability")).first()
    assert kept[0] == pytest.approx(0.5, abs=1e-3) and kept[1] <= 1


def by_hand(cells: dict, targets: list[dict], keep: float, rounds: int) -> dict:
    """Probability of each cell (a tuple of values) after many rounds of raking."""
    total, p = keep * sum(cells.values()), dict.fromkeys(cells, keep)
    for _ in range(rounds):
        for i, target in enumerate(targets):
            now = {v: sum(n * p[c] for c, n in cells.items() if c[i] == v) for v in target}
            p = {c: min(1.0, p[c] * target[c[i]] * total / now[c[i]]) for c in cells}
    return p


def test_matches_a_plain_loop(spark, labelled):
    docs = labelled.withColumn("_counts", F.lit("mine")).withColumn("_words", F.lit("mine"))
    goals = [{"web": 0.2, "books": 0.3, None: 0.5}, {"en": 0.4, "de": 0.6}]  # more nulls than there are
    tables = {name: spark.createDataFrame(list(goal.items()), "value string, share double")
              for name, goal in zip(("source", "lang"), goals)}
    rows = with_mix(docs, ["source", "lang"], F.col("tokens"), keep=0.6, targets=tables).collect()
    cells: dict = {}
    for r in rows:
        cells[r["source"], r["lang"]] = cells.get((r["source"], r["lang"]), 0) + r["tokens"]
    want = by_hand(cells, goals, 0.6, 300)
    assert all(r["probability"] == pytest.approx(want[r["source"], r["lang"]], abs=5e-3) for r in rows)
    total = 0.6 * sum(cells.values())
    reached = sum(n * want[c] for c, n in cells.items() if c[0] is None) / total
    assert all(r["gap"] == pytest.approx(0.5 - reached, abs=5e-3) for r in rows if r["source"] is None)
    assert {(r["_counts"], r["_words"]) for r in rows} == {("mine", "mine")}


def test_rare_values_are_taken_whole(spark, labelled):
    target = spark.createDataFrame([("en", 0.1), ("de", 0.9)], "value string, share double")
    mixed = with_mix(labelled, ["lang"], F.col("tokens"), keep=0.8, targets={"lang": target})
    assert mixed.where("lang = 'de' and not selected").count() == 0
    assert mixed.where("lang = 'en' and selected").count() > 0


def test_given_targets(spark, labelled):
    target = spark.createDataFrame([("en", 0.25), ("de", 0.75)], "value string, share double")
    mixed = with_mix(labelled, ["source", "lang"], F.col("tokens"), power=1, keep=0.4, targets={"lang": target})
    assert shares(mixed, "lang", F.col("tokens") * F.col("probability")) == pytest.approx({"en": 0.25, "de": 0.75}, abs=1e-3)
    again = with_mix(labelled.repartition(5), ["source", "lang"], F.col("tokens"), power=1, keep=0.4, targets={"lang": target})
    drawn = [{r[0] for r in df.where("selected").select("doc_id").collect()} for df in (mixed, again)]
    assert drawn[0] == drawn[1]


def test_topics_and_odd_rows(corpus):
    docs = corpus(["river boat water"] * 30 + ["stock price market"] * 30 + [None, "", "word " * 200_000])
    got = with_topics(docs.withColumn("topic", F.lit("mine")).withColumn("words", F.lit(1)), topics=3).toPandas().set_index("doc_id")["topic"].sort_index()
    assert len(got) == 63 and got[:30].nunique() == 1 and got[30:60].nunique() == 1 and got[0] != got[30]
    assert with_topics(docs.where("false")).count() == 0
    mixed = with_mix(docs, ["source", "lang"], word_count("text"))
    assert mixed.count() == 63 and mixed.where("selected is null or probability is null").count() == 0
    assert with_mix(docs.where("false"), ["source", "lang"], word_count("text")).count() == 0


def test_frequent_texts_have_topics_of_their_own(corpus):
    kinds = ["river boat water", "stock price market", "goal match player"]
    topics = with_topics(corpus(kinds * 4000), topics=3).groupBy("text").agg(F.collect_set("topic").alias("topics")).collect()
    assert sorted(t for r in topics for t in r["topics"]) == [0, 1, 2]
