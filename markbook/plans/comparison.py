"""Scores of students who took different tests, made comparable.

Each result is taken as the student's level plus the test's ease. The least
squares solution needs, of all results, only how often each two tests were taken
by the same students: a square table of the catalogue of tests, which holds some
hundreds. Tasks add up their students' part of it, so no pairs of results are
formed, and students are read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.plans.scores import normalized_scores
from markbook.sources.tables import Tables

# Students whose results are laid out beside all tests at a time.
STUDENTS_AT_ONCE = 1000


def _finite_scores(tables: Tables) -> DataFrame:
    score = F.col("normalized_score")
    return normalized_scores(tables).where(
        F.col("student_id").isNotNull() & ~F.isnan(score) & (F.abs(score) < float("inf"))).select(
        "student_id", "assessment_id", score.alias("score"))


def _shared(batches: Iterator[pa.RecordBatch], tests: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What the students of one task add to the table of tests: per pair of
    tests, results of one weighted by the other's share of the student's results;
    per test, its points above the students' means, and its first student."""
    size = len(tests)
    shared, above, first = np.zeros((size, size)), np.zeros(size), np.full(size, np.iinfo(np.int64).max)
    for batch in batches:
        for start in range(0, len(batch), STUDENTS_AT_ONCE):
            part = batch.slice(start, STUDENTS_AT_ONCE)
            student, lists = part.column(0).to_numpy(), part.column(1)
            row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            test_id, n, total = (f.to_numpy() for f in lists.flatten().flatten())
            test = np.searchsorted(tests, test_id)
            taken, points = np.zeros((len(part), size)), np.zeros((len(part), size))
            taken[row, test], points[row, test] = n, total
            results = taken.sum(axis=1, keepdims=True)
            shared += taken.T @ (taken / results)
            above += (points - taken * (points.sum(axis=1, keepdims=True) / results)).sum(axis=0)
            np.minimum.at(first, test, student[row])
    a, b = np.nonzero(shared)
    own = a == b
    yield pa.RecordBatch.from_arrays(
        [pa.array(a), pa.array(b), pa.array(shared[a, b]), pa.array(np.where(own, above[a], 0)),
         pa.array(first[a])], names=["a", "b", "shared", "above", "first"])


def _solved(shared: np.ndarray, above: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ease of each test, and the smallest student id of its group; tests
    without results have group -1."""
    results = shared.sum(axis=1)
    ease, group = np.zeros(len(results)), np.full(len(results), -1, np.int64)
    left = results > 0
    while left.any():
        linked = np.zeros(len(results), bool)
        linked[np.flatnonzero(left)[0]] = True
        while (wider := linked | (shared[linked] > 0).any(axis=0)).sum() > linked.sum():
            linked = wider
        n = results[linked]
        # ease is only known up to a constant; the last term makes its sum over all results 0
        equations = np.diag(n) - shared[np.ix_(linked, linked)] + np.outer(n, n) / n.sum()
        ease[linked], group[linked] = np.linalg.solve(equations, above[linked]), first[linked].min()
        left &= ~linked
    return ease, group


def ease_of_tests(tables: Tables) -> DataFrame:
    """Per test with a finite score: its ``ease``, in points of the normalized
    score, and ``group_id``, the smallest id of the students that it is linked with
    through shared tests. Ease sums to 0 over the results of a group."""
    spark = tables.spark
    # the catalogue of tests doesn't grow with the results
    tests = np.sort(tables.assessments.select("id").distinct().toArrow()["id"].to_numpy())
    per_test = (_finite_scores(tables).groupBy("student_id", "assessment_id")
                .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("score").alias("total")))
    students = per_test.groupBy("student_id").agg(F.collect_list(F.struct("assessment_id", "n", "total")).alias("tests"))
    pairs = (students.mapInArrow(lambda b: _shared(b, tests), "a long, b long, shared double, above double, first long")
                     .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("shared", "above")], F.min("first").alias("first")))
    found = {name: column.to_numpy() for name, column in zip(pairs.columns, pairs.toArrow().columns)}
    shared, above, first = np.zeros((len(tests),) * 2), np.zeros(len(tests)), np.zeros(len(tests), np.int64)
    own = found["a"] == found["b"]
    shared[found["a"], found["b"]] = found["shared"]
    above[found["a"][own]], first[found["a"][own]] = found["above"][own], found["first"][own]
    ease, group = _solved(shared, above, first)
    rows = [(int(t), float(e), int(g)) for t, e, g, n in zip(tests, ease, group, shared.diagonal()) if n > 0]
    return spark.createDataFrame(rows, "assessment_id long, ease double, group_id long")


def comparable_scores(tables: Tables, ease: DataFrame) -> DataFrame:
    """Per student with a finite score: number and mean of their results, and the
    ``level`` that is left when each test's ease is taken off. Levels compare
    within a ``group_id``: students linked by shared tests, directly or through others."""
    return _finite_scores(tables).join(ease, "assessment_id").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("results"), F.avg("score").alias("mean_score"),
        F.avg(F.col("score") - F.col("ease")).alias("level"), F.min("group_id").alias("group_id"))
