"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from markbook.llm import near_vectors
from markbook.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows: list[tuple], cosine: float) -> dict:
    good = [(i, np.array(v, float), label) for i, v, label in rows
            if v and label is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    near = {i: {j for j, w, other in good if j != i and other == label and len(v) == len(w)
                and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine} for i, v, label in good}
    group = {i: i for i, _, _ in rows}
    for _ in rows:
        group |= {i: min(group[j] for j in {i, *near[i]}) for i in near}
    return {i: (len(near.get(i, ())), group[i], group[i] == i) for i, _, _ in rows}


@pytest.mark.parametrize("size", [5, 1500])
def test_matches_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(near_vectors, "BLOCK", size)
    rng = np.random.default_rng(size)
    centers = rng.normal(size=(40, 24))
    rows = [(i, (centers[i % 40] + rng.normal(size=24) * rng.choice([0, 0.05, 0.12, 0.3])).astype(np.float32).tolist(), i % 2)
            for i in range(600)]
    rows += [(600 + i, (centers[0] + rng.normal(size=24) * 0.1).astype(np.float32).tolist(), 0) for i in range(80)]
    v = rows[0][1]
    odd = [None, [], [0.0] * 24, [None, *v[1:]], [float("nan"), *v[1:]], [float("inf"), *v[1:]], v[:23], v, [x * 1e15 for x in v]]
    rows += [(1000 + i, x, 0) for i, x in enumerate(odd)] + [(2000, v, None), (2001, v, 1)]
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = by_hand(rows, 0.98)
    links = sum(n for n, _, _ in want.values())
    # recall; and never a link that isn't there
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.99 * links > 1000
    assert sum(got[i] != want[i] for i in want) <= 0.01 * len(want)
    assert {i: got[i] for i in got if i >= 1000} == {i: want[i] for i in want if i >= 1000}


def test_small_tables(spark):
    rows = spark.createDataFrame([(3, [1.0], 0), (4, [2.0], 0), (5, [-1.0], 0), (None, [1.0], 0)], SCHEMA)
    got = near_duplicate_vectors(rows.withColumn("cell", F.lit(1))).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True), (None, 0, None, True)]
    assert near_duplicate_vectors(rows.where("false")).count() == 0
    assert near_duplicate_vectors(rows.where("vec_id is null")).count() == 1
