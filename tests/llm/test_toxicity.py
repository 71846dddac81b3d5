"""Toxicity scores, on made-up texts and on held-out labels."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from markbook.llm.jobs import toxicity_scores
from markbook.llm.toxicity import fit, fit_on, labelled_sample, with_toxicity
from tests.conftest import data_root

# made up for the test: harmless words stand for insults
MILD = ["the garden is quiet today and the rain has stopped", "we read a long book about rivers and boats",
        "numbers are easy once you know how they add up", "please bring your own pencil to the lesson"] * 12
RUDE = [f"{t} you {w}" for t in MILD[:12] for w in ("blockhead", "numskull", "dunderpate", "nincompoop")]


def model():
    return fit(pa.array(MILD + RUDE), np.r_[np.zeros(len(MILD)), np.ones(len(RUDE))])


def test_unseen_spellings_share_subwords():
    scores = model().scores(pa.array([
        "such blockheadish talk", "what numskulls", "a quiet garden", "rivers and boats", None, "", " \n%"]))
    assert scores[:2].min() > 0.7 and scores[2:4].max() < 0.5
    assert scores[4:].tolist() == [0, 0, 0]


def test_one_insult_in_a_very_long_text_counts():
    long = " ".join(MILD * 400)
    scores = model().scores(pa.array([long, f"{long} blockhead {long}"]))
    assert scores[0] < 0.5 and scores[1] > 0.7


def test_working_memory_does_not_grow_with_the_texts():
    # made-up words, all different, so that each has n-grams of its own
    texts = pa.array([" ".join(f"w{i * 7919:x}q{j * 104729:x}" for j in range(1000)) for i in range(300)])
    scorer = model()
    tracemalloc.start()
    try:
        assert len(scorer.scores(texts)) == 300
        assert tracemalloc.get_traced_memory()[1] < 200 << 20
    finally:
        tracemalloc.stop()


def test_without_both_classes_nothing_is_toxic():
    assert fit(pa.array(MILD), np.zeros(len(MILD))).scores(pa.array(RUDE)).max() < 0.5
    assert fit(pa.array([], pa.string()), np.array([])).scores(pa.array(["x"])).max() < 0.5


def test_rows_columns_and_missing_labels(spark, corpus):
    docs = corpus(["you blockhead", None, "you blockhead", ""]).withColumn("score", F.lit("mine"))
    got = with_toxicity(docs, model())
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"] and got.count() == 4
    assert with_toxicity(docs.where("false"), model()).count() == 0
    labels = spark.createDataFrame([(0, 1), (1, None), (9, 0), (None, 1)], "doc_id long, toxic int")
    assert fit_on(labelled_sample(docs, labels, F.lit(True))).scores(pa.array(["x"]))[0] < 0.5


def test_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic = rows["toxic"] == 1
    # from some 300 toxic texts in four languages
    assert (rows["predicted"][toxic] == 1).mean() > 0.9
    assert (rows["predicted"][~toxic] == 1).mean() < 0.03
    ranks = rows["score"].rank()
    area = (ranks[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum()
    assert area > 0.93
