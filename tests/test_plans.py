"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time
Python, and filters pushed into the scans."""

import pytest

from markbook.operators.filters import Filters
from markbook.plans import attendance as A
from markbook.plans import quality as Q
from markbook.plans import reports as R
from markbook.plans import requests as RQ
from markbook.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_an_ordered_limit(spark, sf_small):
    plan = _plan(A.top_absent_students(Tables.load(spark, sf_small)))
    assert "TakeOrderedAndProject" in plan


def test_only_absences_are_compared_for_the_most_absent(spark, sf_small):
    assert "EqualTo(absent,true)" in _plan(A.top_absent_students(Tables.load(spark, sf_small)))


def test_pairs_count_sessions_without_copying_rows(spark, sf_small):
    assert "Expand" not in _plan(A.tutor_student_pairs(Tables.load(spark, sf_small)))


@pytest.mark.parametrize("query", [A.grade_level_attendance, Q.student_count_reconciliation])
def test_copies_are_told_by_keys_alone(spark, sf_small, query):
    assert "first(" not in _plan(query(Tables.load(spark, sf_small)))


def test_absence_runs_range_partition_the_rows(spark, sf_small):
    plan = _plan(A.absence_streaks(Tables.load(spark, sf_small)))
    assert "rangepartitioning" in plan and "MapInPandas" in plan


def test_session_filters_reach_the_scan(spark, sf_small):
    plan = _plan(R.student_session_log(Tables.load(spark, sf_small),
                                       Filters(location_id=4, semester_id=9)))
    assert "EqualTo(location_id,4)" in plan and "EqualTo(semester_id,9)" in plan
