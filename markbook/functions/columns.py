"""Scalar and aggregate column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def session_day(ts: ColumnOrName) -> Column:
    """The calendar day of a session timestamp (time of day dropped)."""
    return F.to_date(_c(ts))


def subject_label(subject_id: ColumnOrName, title: ColumnOrName) -> Column:
    """'NA' when the subject id is null, else the subject's title.

    An id with no subject row has a null title, so this is not a coalesce:
    unknown subjects stay null while missing ones read 'NA'.
    """
    return F.when(_c(subject_id).isNull(), F.lit("NA")).otherwise(_c(title))


def attendance_mark(absent: ColumnOrName) -> Column:
    """'A' for an absence; 'P' when absent is false or unrecorded (null)."""
    return F.when(_c(absent), F.lit("A")).otherwise(F.lit("P"))


def normalized_score(score: ColumnOrName, max_score: ColumnOrName) -> Column:
    """Score as a percentage of the maximum, rounded to 2 places, halves to even.

    The percentage is scaled by 100, rounded to the nearest integer with ties
    to even, and scaled back, in double precision (1 of 32 gives 3.12). A null
    score or maximum, or a zero maximum, gives null. Not capped at 100.
    """
    pct = F.try_divide(_c(score), _c(max_score)) * F.lit(100.0)
    return F.rint(pct * F.lit(100.0)) / F.lit(100.0)


def substitute_flag(substitute: ColumnOrName) -> Column:
    """Aggregate: 'Yes' if any row had a substitute, else 'No' (nulls skipped)."""
    return F.when(F.bool_or(_c(substitute)), F.lit("Yes")).otherwise(F.lit("No"))


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a day."""
    d = _c(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(day: ColumnOrName) -> Column:
    """The first day of the day's calendar month."""
    return F.trunc(F.to_date(_c(day)), "month")


def hour_start(ts: ColumnOrName) -> Column:
    """A timestamp truncated to its hour, keeping the no-time-zone type."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def count_true(cond: ColumnOrName) -> Column:
    """Aggregate: rows where a boolean is true (null counts as not true)."""
    return F.count_if(F.coalesce(_c(cond), F.lit(False)))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Aggregate: sum with nulls as 0, and 0 (not null) when every value is null."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast("bigint")


def ntz_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from 'yyyy-MM-dd[ HH:mm:ss]' text, independent of
    the session time zone."""
    return F.lit(value).cast("timestamp_ntz")
