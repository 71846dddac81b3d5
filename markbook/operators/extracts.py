"""The three joined extracts every report starts from.

* tutor extract: one row per session with its tutor's names and program;
* student attendance extract: one row per attendance row with its student,
  session time, subject label and program;
* assessment extract: one row per distinct test result with its student, the
  test's attributes, session time and subject title.

Joins are plain equi-joins; the optimizer picks broadcast or sort-merge from
table sizes, and adaptive execution splits the partitions of hot keys (the
shared walk-in student) at run time. Copies in the fact tables are removed
with an aggregate, which Spark pre-combines on the map side before any
shuffle, so even a very large group of copies never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.columns import subject_label
from markbook.operators.filters import Filters, filter_subject, require_scope, scope_sessions
from markbook.sources.tables import Tables

NO_FILTERS = Filters()

TUTOR_EXTRACT_COLUMNS = ["session_id", "tutor_id", "session_date", "substitute", "student_count",
                         "start_time", "duration", "notes", "first_name", "last_name",
                         "program_name", "program_id"]
STUDENT_EXTRACT_COLUMNS = ["id", "first_name", "last_name", "grade_level", "session_id", "absent",
                           "duration", "session_date", "timeframe", "timeframe_start",
                           "timeframe_end", "subject", "program_name"]
ASSESSMENT_EXTRACT_COLUMNS = ["assessment_title", "max_score", "score", "session_date", "letter",
                              "cycle", "pre", "mid", "post", "version", "first_name", "last_name",
                              "id", "session_id", "subject_id", "subject_title"]


def attendance_rows(session_students: DataFrame) -> DataFrame:
    """Attendance rows with copies (same ``id``) counted once."""
    return session_students.dropDuplicates(["id"])


def result_rows(assessments_students: DataFrame) -> DataFrame:
    """Test results with identical rows counted once."""
    return assessments_students.distinct()


FILTER_DIMS = ["_f_location_id", "_f_program_id", "_f_semester_id", "_f_session_id", "_f_subject_id"]


def _session_dims(prefix: str = "") -> list:
    return [F.col(f"{prefix}location_id").alias("_f_location_id"),
            F.col(f"{prefix}program_id").alias("_f_program_id"),
            F.col(f"{prefix}semester_id").alias("_f_semester_id"), F.col("id").alias("_f_session_id")]


def _session_scoped(filters: Filters) -> bool:
    return any(v is not None for v in (filters.location_id, filters.program_id,
                                       filters.semester_id, filters.date_from))


def _in_scoped_sessions(facts: DataFrame, sessions: DataFrame, filters: Filters) -> DataFrame:
    """Fact rows whose session a request's session filters select.

    Applied before copies are removed, so the de-duplicating shuffle carries
    only the selected rows; without session filters the facts pass as they are.
    """
    if not _session_scoped(filters):
        return facts
    ids = scope_sessions(sessions, filters, with_subject=False).select(F.col("id").alias("_scoped"))
    return facts.join(ids, facts.session_id == ids._scoped, "left_semi")


def tutor_sessions(tables: Tables, filters: Filters = NO_FILTERS, *,
                   require_filter: bool = False, with_dims: bool = False) -> DataFrame:
    """Sessions LEFT tutors LEFT programs; one row per selected session.

    ``program_id`` comes from ``programs``, so it is null when that join misses.
    With ``require_filter`` a request with no filter selects nothing, as tutor
    requests do. ``with_dims`` adds the session's filter columns (``_f_*``) so
    many requests can be matched to the rows at once.
    """
    s = scope_sessions(tables.sessions, filters, with_subject=True)
    t = tables.tutors.select(F.col("id").alias("_tutor_key"), "first_name", "last_name")
    p = tables.programs.select(F.col("id").alias("_program_key"), "program_name")
    df = (s.join(t, s.tutor_id == t._tutor_key, "left")
           .join(p, s.program_id == p._program_key, "left")
           .select(F.col("id").alias("session_id"), "tutor_id", "session_date", "substitute",
                   "student_count", "start_time", "duration", "notes", "first_name",
                   "last_name", "program_name", F.col("_program_key").alias("program_id"),
                   *(_session_dims() + [F.col("subject_id").alias("_f_subject_id")]
                     if with_dims else [])))
    return require_scope(df, filters) if require_filter else df


def student_sessions(tables: Tables, filters: Filters = NO_FILTERS, *,
                     with_dims: bool = False) -> DataFrame:
    """Students JOIN attendance JOIN sessions, LEFT subjects (by the attendance
    row's subject), LEFT programs (by the session's program).

    ``session_id`` is the attendance row's own id; ``session_date`` keeps the
    full timestamp. The subject filter reads the attendance row's subject unless
    the request lifts it with ``subject_all``.
    """
    att = _in_scoped_sessions(tables.session_students, tables.sessions, filters)
    if not filters.subject_all:
        att = filter_subject(att, "subject_id", filters.subject_id)
    att = attendance_rows(att)
    att = att.select(F.col("id").alias("_row_id"), F.col("student_id").alias("_student_key"),
                     F.col("session_id").alias("_session_key"),
                     F.col("subject_id").alias("_row_subject"), "absent",
                     F.col("duration").alias("_row_duration"))
    st = tables.students.select("id", "first_name", "last_name", "grade_level", "timeframe",
                                "timeframe_start", "timeframe_end")
    se = scope_sessions(tables.sessions, filters, with_subject=False).select(
        F.col("id").alias("_sess_id"), "session_date", F.col("program_id").alias("_sess_program"),
        *_session_dims())
    sj = tables.subjects.select(F.col("id").alias("_subject_key"), F.col("title").alias("_title"))
    pg = tables.programs.select(F.col("id").alias("_program_key"), "program_name")
    joined = (att.join(se, att._session_key == se._sess_id, "inner")
                 .join(st, att._student_key == st.id, "inner")
                 .join(sj, att._row_subject == sj._subject_key, "left")
                 .join(pg, se._sess_program == pg._program_key, "left"))
    return joined.select("id", "first_name", "last_name", "grade_level",
                         F.col("_row_id").alias("session_id"), "absent",
                         F.col("_row_duration").alias("duration"), "session_date", "timeframe",
                         "timeframe_start", "timeframe_end",
                         subject_label("_row_subject", "_title").alias("subject"),
                         "program_name",
                         *([*FILTER_DIMS[:4], F.col("_row_subject").alias("_f_subject_id")]
                           if with_dims else []))


def student_assessments(tables: Tables, filters: Filters = NO_FILTERS, *,
                        with_dims: bool = False) -> DataFrame:
    """Results JOIN students, LEFT assessments, JOIN sessions, LEFT subjects.

    ``session_id`` and ``subject_id`` are the result's own; ``subject_title`` has
    no 'NA' label. The subject filter reads the result's subject.
    """
    res = _in_scoped_sessions(tables.assessments_students, tables.sessions, filters)
    res = result_rows(filter_subject(res, "subject_id", filters.subject_id))
    res = res.select(F.col("student_id").alias("_student_key"),
                     F.col("assessment_id").alias("_test_key"), "session_id", "subject_id",
                     "score")
    st = tables.students.select("id", "first_name", "last_name")
    te = tables.assessments.select(F.col("id").alias("_test_id"),
                                   F.col("title").alias("assessment_title"), "max_score", "letter",
                                   "cycle", "pre", "mid", "post", "version")
    se = scope_sessions(tables.sessions, filters, with_subject=False).select(
        F.col("id").alias("_sess_id"), "session_date", *_session_dims())
    sj = tables.subjects.select(F.col("id").alias("_subject_key"),
                                F.col("title").alias("subject_title"))
    joined = (res.join(se, res.session_id == se._sess_id, "inner")
                 .join(st, res._student_key == st.id, "inner")
                 .join(te, res._test_key == te._test_id, "left")
                 .join(sj, res.subject_id == sj._subject_key, "left"))
    return joined.select(*ASSESSMENT_EXTRACT_COLUMNS,
                         *([*FILTER_DIMS[:4], F.col("subject_id").alias("_f_subject_id")]
                           if with_dims else []))
