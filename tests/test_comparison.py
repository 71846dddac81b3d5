"""Levels of students against a dense least squares solution, on made-up results."""

import random

import numpy as np
import pytest

from markbook.plans import comparison as C
from markbook.sources.schemas import TABLE_SCHEMAS
from markbook.sources.tables import Tables


def _tables(spark, results, tests) -> Tables:
    rows = [{"student_id": s, "assessment_id": t, "session_id": i, "score": x} for i, (s, t, x) in enumerate(results)]
    catalogue = [{"id": t, "max_score": 100.0} for t in tests]
    return Tables.from_frames(
        spark, assessments_students=spark.createDataFrame(rows, TABLE_SCHEMAS["assessments_students"]),
        assessments=spark.createDataFrame(catalogue, TABLE_SCHEMAS["assessments"]))


def test_levels_are_the_least_squares(spark, monkeypatch):
    monkeypatch.setattr(C, "STUDENTS_AT_ONCE", 7)
    rng = random.Random(4)
    # two groups without a common test, one student with most results, and one with one
    results = [(s, rng.choice(range(10, 16)), float(rng.randrange(100))) for s in range(50, 90) for _ in range(3)]
    results += [(s, rng.choice([20, 21]), float(rng.randrange(100))) for s in range(20, 30) for _ in range(2)]
    results += [(50, rng.choice(range(10, 16)), 40.0 + i % 9) for i in range(200)] + [(7, 30, 55.0)]
    odd = [(50, 10, None), (51, 99, 5.0), (60, 11, float("nan")), (61, 11, float("inf"))]
    tables = _tables(spark, results + odd, [*range(10, 16), 20, 21, 30, 31])
    ease = C.ease_of_tests(tables)
    got = {r["student_id"]: r for r in C.comparable_scores(tables, ease).collect()}
    students, tests = sorted({s for s, _, _ in results}), sorted({t for _, t, _ in results})
    matrix = np.zeros((len(results), len(students) + len(tests)))
    for i, (s, t, _) in enumerate(results):
        matrix[i, students.index(s)] = matrix[i, len(students) + tests.index(t)] = 1
    found = np.linalg.lstsq(matrix, np.array([x for *_, x in results]), rcond=None)[0]
    groups = {s: 7 if s == 7 else 20 if s < 50 else 50 for s in students}
    for g in (7, 20, 50):
        own = [(s, t) for s, t, _ in results if groups[s] == g]
        constant = np.mean([found[len(students) + tests.index(t)] for _, t in own])
        for s in {s for s, _ in own}:
            assert got[s]["level"] == pytest.approx(found[students.index(s)] + constant, abs=1e-7)
            assert got[s]["group_id"] == g and got[s]["results"] == sum(x == s for x, _, _ in results)
    assert set(got) == set(students) and {r[0] for r in ease.select("assessment_id").collect()} == set(tests)


def test_no_results(spark):
    tables = _tables(spark, [], [1])
    assert C.comparable_scores(tables, C.ease_of_tests(tables)).count() == 0
    assert C.ease_of_tests(_tables(spark, [], [])).count() == 0
