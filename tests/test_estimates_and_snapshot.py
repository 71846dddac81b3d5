"""Approximate answers against exact counts, and the typed lake snapshot."""

import math

import pytest
from pyspark.sql import functions as F

from markbook import jobs
from markbook.plans import attendance as A
from markbook.plans import scores as S
from markbook.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS
from markbook.sources.tables import SchemaMismatch, Tables, conform
from tests.compare import duckdb_rows


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 100 else 0.02 * exact)


def test_distinct_students_by_location_within_two_percent(spark, sf_odd):
    got = {r[0]: r[1] for r in A.approx_distinct_students_by_location(
        Tables.load(spark, sf_odd)).collect()}
    _, exact = duckdb_rows(sf_odd, """
        SELECT s.location_id, count(DISTINCT a.student_id) FROM session_students a
        JOIN sessions s ON s.id = a.session_id GROUP BY 1""")
    assert set(got) == {k for k, _ in exact}
    assert all(_within(got[k], n) for k, n in exact)


def test_daily_active_students_within_two_percent(spark, sf_odd):
    got = {r[0]: r[1] for r in A.approx_daily_active_students(Tables.load(spark, sf_odd)).collect()}
    _, exact = duckdb_rows(sf_odd, """
        SELECT CAST(s.session_date AS DATE), count(DISTINCT a.student_id) FROM session_students a
        JOIN sessions s ON s.id = a.session_id
        WHERE s.session_date IS NOT NULL AND a.absent IS NOT TRUE GROUP BY 1""")
    assert set(got) == {k for k, _ in exact}
    assert all(_within(got[k], n) for k, n in exact)


def test_score_quantiles_are_scores_near_the_exact_rank(spark, sf_odd):
    tables = Tables.load(spark, sf_odd)
    got = {r["assessment_id"]: r for r in S.score_quantiles_by_assessment(tables).collect()}
    scores = {}
    for r in S.normalized_scores(tables).where(F.col("normalized_score").isNotNull()).collect():
        scores.setdefault(r["assessment_id"], []).append(r["normalized_score"])
    assert set(got) == set(scores)
    for test_id, values in scores.items():
        values.sort()
        n = len(values)
        row = got[test_id]
        assert row["scored"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert est in values
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_snapshot_copies_every_row(spark, sf_small):
    out = {r["table_name"]: r for r in jobs.source_snapshot(spark, sf_small).collect()}
    assert set(out) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        _, rows = duckdb_rows(sf_small, f"SELECT count(*) FROM {name}")
        assert out[name]["rows_read"] == out[name]["rows_written"] == rows[0][0]
        assert out[name]["column_count"] == len(TABLE_SCHEMAS[name].fields)


def test_a_changed_column_type_fails_the_scan(spark):
    df = spark.createDataFrame([(1, "x")], "id int, program_name string")
    with pytest.raises(SchemaMismatch):
        conform(df, TABLE_SCHEMAS["programs"], "programs")
