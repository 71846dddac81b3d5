"""Scanning tables from a relational store over JDBC (embedded, in-memory Derby)."""

import uuid

import pytest

from markbook.operators.filters import Filters
from markbook.plans import reports as R
from markbook.sources.tables import SchemaMismatch, Tables


def test_tables_round_trip_through_jdbc(spark, sf_small):
    parquet = Tables.load(spark, sf_small)
    url = f"jdbc:derby:memory:markbook{uuid.uuid4().hex[:8]};create=true"
    for name in ("sessions", "tutors", "programs"):
        parquet.table(name).write.jdbc(url, f"APP.{name}", properties={
            "driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    source = {"url": url, "schema": "APP", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    lowest, highest = parquet.sessions.selectExpr("min(id)", "max(id)").first()
    source["tables"] = {"sessions": {"partitionColumn": "id", "lowerBound": str(lowest), "upperBound": str(highest),
                                     "numPartitions": "3"}}
    jdbc = Tables.load(spark, source)
    assert [jdbc.table(name).rdd.getNumPartitions() for name in ("sessions", "tutors")] == [3, 1]
    for name in ("sessions", "tutors", "programs"):
        assert jdbc.table(name).schema.simpleString() == parquet.table(name).schema.simpleString()
        assert sorted(jdbc.table(name).collect()) == sorted(parquet.table(name).collect())
    f = Filters(location_id=1)
    a = R.tutor_session_log(jdbc, f).collect()
    b = R.tutor_session_log(parquet, f).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    parquet.programs.drop("program_name").write.jdbc(url, "APP.subjects")
    with pytest.raises(SchemaMismatch):
        jdbc.table("subjects")


def test_filters_reach_the_parquet_scan(spark, sf_small):
    tables = Tables.load(spark, sf_small)
    plan = R.tutor_session_log(tables, Filters(location_id=1, program_id=3))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(location_id), IsNotNull(program_id), " \
           "EqualTo(location_id,1), EqualTo(program_id,3)" in plan or \
           ("EqualTo(location_id,1)" in plan and "EqualTo(program_id,3)" in plan)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
