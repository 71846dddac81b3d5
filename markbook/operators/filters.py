"""Request filters.

A request may set a location, program and semester (always compared with the
session's own columns), a subject (compared with a column that depends on the
extract) and a day window. Unset filters are simply not applied, so the
optimizer sees only the active predicates and pushes them into the scan.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.columns import ntz_literal

# The request payload's "unset" date value.
ZERO_DATE = "0001-01-01T00:00:00Z"

_INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


def _id_value(value: object) -> int | None:
    """Request id field: None, '', 0 and '0' are unset; integers and integer text
    are values; anything else raises ValueError."""
    if value is None or value == "":
        return None
    if isinstance(value, bool):
        raise ValueError(f"malformed id {value!r}")
    if isinstance(value, int):
        return value or None
    if isinstance(value, str) and _INT_TEXT.match(value):
        return int(value) or None
    raise ValueError(f"malformed id {value!r}")


def _day_value(value: object) -> _dt.date | None:
    """Request date text: the first ten characters as yyyy-MM-dd; the zero value
    is unset."""
    if value is None or value == ZERO_DATE:
        return None
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


@dataclass(frozen=True)
class Filters:
    """The optional filters of one report request. ``None`` means unset.

    ``subject_all`` lifts the attendance-subject filter of student session
    requests (the payload's ``subject: "all"``).
    """

    location_id: int | None = None
    program_id: int | None = None
    semester_id: int | None = None
    subject_id: int | None = None
    subject_all: bool = False
    date_from: _dt.date | None = None
    date_to: _dt.date | None = None

    @classmethod
    def from_request(cls, location_id=None, program_id=None, semester_id=None,
                     subject_id=None, subject=None, date=None, date_end=None) -> "Filters":
        """Filters from request field values as they appear in a payload.

        Date bounds use the first ten characters of the text, so a time of day
        or an offset never shifts the day. An end date without a start filters
        nothing. ``subject_id='all'`` is a wildcard.
        """
        start = _day_value(date)
        end = _day_value(date_end) if start is not None else None
        return cls(location_id=_id_value(location_id), program_id=_id_value(program_id),
                   semester_id=_id_value(semester_id),
                   subject_id=None if subject_id == "all" else _id_value(subject_id),
                   subject_all=subject == "all", date_from=start, date_to=end)

    def is_scoped(self) -> bool:
        """True when any filter is set (a tutor request needs one)."""
        return any(v is not None for v in (self.location_id, self.program_id, self.semester_id,
                                           self.subject_id, self.date_from))


def filter_scope(df: DataFrame, location_id: int | None = None, program_id: int | None = None,
                 semester_id: int | None = None, *, location_col: str = "location_id",
                 program_col: str = "program_id", semester_col: str = "semester_id") -> DataFrame:
    """Equality on each set id, ANDed; unset ids add no predicate."""
    for value, col in ((location_id, location_col), (program_id, program_col),
                       (semester_id, semester_col)):
        if value is not None:
            df = df.where(F.col(col) == F.lit(value).cast("bigint"))
    return df


def _day_start(day: _dt.date) -> Column:
    return ntz_literal(day.isoformat())


def day_window(ts: Column, start: _dt.date, end: _dt.date | None) -> Column:
    """Predicate: the day of ``ts`` lies in [start, end] (or on/after start when end
    is None). Written as a timestamp range so Parquet can skip row groups; a null
    timestamp never matches and reversed bounds match nothing."""
    cond = ts >= _day_start(start)
    if end is not None:
        cond = cond & (ts < _day_start(end + _dt.timedelta(days=1)))
    return cond


def filter_date_range(df: DataFrame, col: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows whose day lies between ``start`` and ``end``, both included."""
    return df.where(day_window(F.col(col), start, end))


def filter_date_from(df: DataFrame, col: str, start: _dt.date) -> DataFrame:
    """Rows whose day is on or after ``start``."""
    return df.where(day_window(F.col(col), start, None))


def filter_subject(df: DataFrame, col: str, subject_id: int | None) -> DataFrame:
    """Equality on a subject id column; None (or the 'all' wildcard) is unset."""
    if subject_id is None:
        return df
    return df.where(F.col(col) == F.lit(subject_id).cast("bigint"))


def require_scope(df: DataFrame, filters: Filters) -> DataFrame:
    """No rows at all unless some filter is set (tutor requests)."""
    return df if filters.is_scoped() else df.where(F.lit(False))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Leave out rows with a null in any grouping key, as grouped reports do."""
    return df.dropna(how="any", subset=list(keys))


def scope_sessions(sessions: DataFrame, filters: Filters, *, with_subject: bool) -> DataFrame:
    """Sessions selected by a request's session-level filters (ids and days).

    ``with_subject`` also applies the subject filter to the session's own
    subject, as tutor requests do.
    """
    df = filter_scope(sessions, filters.location_id, filters.program_id, filters.semester_id)
    if filters.date_from is not None and filters.date_to is not None:
        df = filter_date_range(df, "session_date", filters.date_from, filters.date_to)
    elif filters.date_from is not None:
        df = filter_date_from(df, "session_date", filters.date_from)
    if with_subject:
        df = filter_subject(df, "subject_id", filters.subject_id)
    return df
