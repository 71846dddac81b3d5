"""Report requests: decoding, validation, routing and matching.

Requests arrive as raw queue payloads (UTF-8 JSON objects). They are decoded
JVM-side with Spark's variant type, which keeps each field's JSON type, so a
JSON integer, an integer in a string, a float and a boolean are told apart
without any Python. A message may be delivered more than once; it is judged
by its earliest delivery. What requests select is counted in ``matching``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.operators.filters import ZERO_DATE
from markbook.sources.tables import Tables

ID_FIELDS = ["location_id", "program_id", "semester_id", "subject_id"]
TEXT_FIELDS = ["entity", "sort_key", "data_type", "s3_output_key"]
DECODED_COLUMNS = ["message_id", "received_at", "valid", "entity", "sort_key", "data_type",
                   "location_id", "program_id", "semester_id", "subject_id", "subject_all",
                   "date_from", "date_to", "s3_output_key"]
ENTITIES = ("tutor", "student")

# Report selectors: (entity, data_type or None for any, sort_key) -> report name.
ROUTES = [
    ("tutor", None, "all", "tutor_session_log"),
    ("tutor", None, "group_tutors", "tutor_attendance_summary"),
    ("student", "Sessions", "all", "student_session_log"),
    ("student", "Sessions", "group_students", "student_attendance_summary"),
    ("student", "Assessments", "all", "assessment_log"),
    ("student", "Assessments", "group_students", "assessments_by_student"),
]
ASSESSMENT_REPORTS = ("assessment_log", "assessments_by_student")

# JSON white space around a payload, and outer white space inside an id text.
JSON_OUTER_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"
ID_TEXT = r"(?U)^\s*[+-]?[0-9]+\s*$"
OUTER_SPACE = r"(?U)^\s+|\s+$"


def deliveries(report_requests: DataFrame) -> DataFrame:
    """Distinct deliveries: exact copies of a (message_id, received_at) once."""
    return report_requests.dropDuplicates(["message_id", "received_at"])


ALL_FIELDS = ID_FIELDS + TEXT_FIELDS + ["date", "date_end", "subject"]


def decode_requests(report_requests: DataFrame) -> DataFrame:
    """One row per distinct delivery with typed request fields and ``valid``.

    Valid requires a UTF-8 JSON object (outer white space allowed); ``entity``
    exactly 'tutor' or 'student'; a text ``s3_output_key`` that is relative and
    has no '..'; a ``date`` present and not null, and when it is not the zero
    value also a ``date_end`` present and not null; well-formed dates (first
    ten characters as yyyy-MM-dd) and ids. Ids that are missing, null, '' or 0
    (number or text), and a ``subject_id`` of 'all', are unset; an integer or
    a text holding a signed decimal integer is a value; anything else is
    malformed. Invalid rows have every field null.

    The work is staged in projections (payload -> field variants -> JSON type
    and text of each field -> checks) so every field is extracted once.
    """
    # of a key that occurs twice, the last value counts
    report_requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    d = deliveries(report_requests)
    text = F.when(F.call_function("is_valid_utf8", F.col("body")), F.col("body").cast("string"))
    stage1 = d.select("message_id", "received_at", text.alias("_text"))
    trimmed = F.regexp_replace("_text", JSON_OUTER_SPACE, "")
    # The parser ignores what follows the first value. In an array before a mark
    # that no payload can know, the mark comes second only if the payload is one value.
    mark = uuid.uuid4().hex
    whole = F.concat(F.lit("["), F.col("_text"), F.lit(f',"{mark}"]'))
    stage2 = stage1.select("message_id", "received_at",
                           F.call_function("try_parse_json", whole).alias("_v"),
                           (trimmed.startswith("{") & trimmed.endswith("}")).alias("_braced"))

    def found(path: str) -> Column:
        return F.call_function("variant_get", F.col("_v"), F.lit(f"${path}"))

    stage3 = stage2.select(
        "message_id", "received_at",
        F.coalesce(F.col("_braced")
                   & (F.call_function("try_variant_get", F.col("_v"), F.lit("$[1]"), F.lit("string")) == mark)
                   & F.call_function("schema_of_variant", found("[0]")).startswith("OBJECT"),
                   F.lit(False)).alias("_object"),
        *[found(f"[0].{f}").alias(f"_fv_{f}") for f in ALL_FIELDS])

    def kind(fv: Column) -> Column:
        schema = F.call_function("schema_of_variant", fv)
        return (F.when(fv.isNull(), F.lit("missing")).when(schema == "VOID", F.lit("null"))
                 .when(schema == "BIGINT", F.lit("int")).when(schema == "STRING", F.lit("string"))
                 .otherwise(F.lit("other")))

    stage4 = stage3.select(
        "message_id", "received_at", "_object",
        *[kind(F.col(f"_fv_{f}")).alias(f"_k_{f}") for f in ALL_FIELDS],
        *[F.call_function("try_variant_get", F.col(f"_fv_{f}"), F.lit("$"), F.lit("string"))
          .alias(f"_t_{f}") for f in ALL_FIELDS],
        *[F.call_function("try_variant_get", F.col(f"_fv_{f}"), F.lit("$"), F.lit("bigint"))
          .alias(f"_i_{f}") for f in ID_FIELDS])

    def k(f: str) -> Column:
        return F.col(f"_k_{f}")

    def t(f: str) -> Column:
        return F.col(f"_t_{f}")

    id_cols, checks = {}, [F.col("_object")]
    for f in ID_FIELDS:
        unset_text = (t(f) == "") | ((t(f) == "all") if f == "subject_id" else F.lit(False))
        from_text = F.when(t(f).rlike(ID_TEXT), F.regexp_replace(t(f), OUTER_SPACE, "")
                           .try_cast("bigint"))
        value = (F.when(k(f) == "int", F.col(f"_i_{f}"))
                  .when((k(f) == "string") & ~unset_text, from_text))
        bad = ((k(f) == "other") | ((k(f) == "int") & F.col(f"_i_{f}").isNull())
               | ((k(f) == "string") & ~unset_text & from_text.isNull()))
        id_cols[f] = F.when(value != 0, value)
        checks.append(~bad)

    def day(f: str) -> tuple[Column, Column, Column]:
        zero = (k(f) == "string") & (t(f) == ZERO_DATE)
        parsed = F.when((k(f) == "string") & ~zero, F.call_function(
            "try_to_date", F.substring(t(f), 1, 10), F.lit("yyyy-MM-dd")))
        bad = k(f).isin("int", "other") | ((k(f) == "string") & ~zero & parsed.isNull())
        return parsed, zero, bad

    start, start_zero, start_bad = day("date")
    end, end_zero, end_bad = day("date_end")
    def present(f: str) -> Column:
        return k(f).isin("string", "int", "other")

    key = t("s3_output_key")
    checks += [
        (k("entity") == "string") & t("entity").isin(*ENTITIES),
        (k("s3_output_key") == "string") & ~key.startswith("/") & ~key.contains(".."),
        present("date") & ~start_bad & (start_zero | (present("date_end") & ~end_bad)),
    ]
    stage5 = stage4.select(
        "message_id", "received_at", F.coalesce(_all(checks), F.lit(False)).alias("valid"),
        t("entity").alias("entity"), t("sort_key").alias("sort_key"),
        t("data_type").alias("data_type"), *[id_cols[f].alias(f) for f in ID_FIELDS],
        ((k("subject") == "string") & (t("subject") == "all")).alias("subject_all"),
        F.when(~start_zero, start).alias("date_from"),
        F.when(~start_zero & ~end_zero, end).alias("date_to"),
        key.alias("s3_output_key"))
    return stage5.select("message_id", "received_at", "valid",
                         *[F.when(F.col("valid"), F.col(c)).alias(c) for c in DECODED_COLUMNS[3:]])


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """Each message judged once, by its earliest delivery, plus its number of
    distinct deliveries. ``min_by`` is a partial aggregate, so a message
    delivered many times never gathers its deliveries in one task."""
    cols = [c for c in DECODED_COLUMNS if c != "message_id"]
    agg = decoded.groupBy("message_id").agg(
        F.min_by(F.struct(*cols), F.col("received_at")).alias("_first"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select("message_id", *[F.col(f"_first.{c}").alias(c) for c in cols], "deliveries")


def route(entity: Column, data_type: Column, sort_key: Column) -> Column:
    """The report a request selects; null for any other combination."""
    expr = None
    for ent, dtype, skey, name in ROUTES:
        cond = (entity == ent) & (sort_key == skey)
        if dtype is not None:
            cond = cond & (data_type == dtype)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def routed_requests(report_requests: DataFrame) -> DataFrame:
    """Valid requests (earliest delivery) with the report each selects."""
    first = first_deliveries(decode_requests(report_requests)).where(F.col("valid"))
    return first.withColumn("report", route(F.col("entity"), F.col("data_type"),
                                            F.col("sort_key")))


def request_routing(tables: Tables) -> DataFrame:
    """Per valid message: the report it asks for (null when unrouted)."""
    return routed_requests(tables.report_requests).select("message_id", "report")


def request_decode(tables: Tables) -> DataFrame:
    """Per distinct delivery: typed request fields and a validity flag."""
    return decode_requests(tables.report_requests)


def latest_request_per_output_key(tables: Tables) -> DataFrame:
    """Per output key named by valid requests: the request whose file stands
    last (latest arrival, then higher message id) and how many named it."""
    valid = first_deliveries(decode_requests(tables.report_requests)).where(F.col("valid"))
    agg = valid.groupBy("s3_output_key").agg(
        F.max(F.struct("received_at", "message_id")).alias("_last"),
        F.countDistinct("message_id").alias("requests"))
    return agg.select("s3_output_key", F.col("_last.message_id").alias("message_id"),
                      F.col("_last.received_at").alias("received_at"), "requests")


def message_delivery_summary(tables: Tables) -> DataFrame:
    """Per message: distinct deliveries, exact copies, first and last delivery
    time, and the payload size in bytes."""
    rr = tables.report_requests
    return rr.groupBy("message_id").agg(
        F.countDistinct("received_at").alias("deliveries"),
        (F.count(F.lit(1)) - F.countDistinct("received_at")).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max(F.length("body")).cast("bigint").alias("body_bytes"))
