"""Declared schemas of the ten operational tables.

Timestamps carry no time zone (local wall time), so they are
``timestamp_ntz``. Ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, B, D, TS, DT = LongType(), StringType(), BooleanType(), DoubleType(), TimestampNTZType(), DateType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "programs": _schema(("id", L), ("program_name", S)),
    "subjects": _schema(("id", L), ("title", S)),
    "assessments": _schema(("id", L), ("title", S), ("max_score", D), ("letter", S),
                           ("cycle", L), ("pre", B), ("mid", B), ("post", B), ("version", L)),
    "tutors": _schema(("id", L), ("first_name", S), ("last_name", S)),
    "students": _schema(("id", L), ("first_name", S), ("last_name", S), ("grade_level", L),
                        ("timeframe", B), ("timeframe_start", DT), ("timeframe_end", DT)),
    "sessions": _schema(("id", L), ("tutor_id", L), ("location_id", L), ("program_id", L),
                        ("semester_id", L), ("subject_id", L), ("session_date", TS),
                        ("substitute", B), ("student_count", L), ("start_time", S),
                        ("duration", L), ("notes", S)),
    "session_students": _schema(("id", L), ("student_id", L), ("session_id", L),
                                ("subject_id", L), ("absent", B), ("duration", L)),
    "assessments_students": _schema(("student_id", L), ("assessment_id", L), ("session_id", L),
                                    ("subject_id", L), ("score", D)),
    "report_requests": _schema(("message_id", L), ("received_at", TS), ("body", BinaryType())),
    "organization_report": _schema(("s3_output_key", S), ("status", S), ("retry_count", L)),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)
