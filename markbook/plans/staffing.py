"""Who teaches, who could, and how many will be needed."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.columns import session_day
from markbook.operators.components import linked
from markbook.sources.tables import Tables

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE

# -- substitutes -----------------------------------------------------------------------------------

# Tutors considered for a session at first; each further round considers ten times as many.
FIRST_CHOICE = 16


def session_spans(sessions: DataFrame) -> DataFrame:
    """Dated sessions with ``starts`` and ``ends`` in microseconds of local time.
    One that starts at midnight (only its day was entered) or has no duration
    above 0 fills its whole day."""
    at = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', session_date)")
    timed = (F.col("starts") % DAY != 0) & F.coalesce(F.col("duration") > 0, F.lit(False))
    day = F.floor(F.col("starts") / DAY) * DAY
    return (sessions.where(F.col("session_date").isNotNull()).withColumn("starts", at)
                    .withColumn("ends", F.when(timed, F.col("starts") + F.col("duration") * MINUTE).otherwise(day + DAY))
                    .withColumn("starts", F.when(timed, F.col("starts")).otherwise(day)))


def _days_touched() -> Column:
    return F.explode(F.sequence(F.floor(F.col("starts") / DAY), F.floor((F.col("ends") - 1) / DAY)))


def substitute_candidates(tables: Tables, materialize, wanted: int = 3) -> DataFrame:
    """For each dated session with a subject but no known tutor: up to ``wanted``
    tutors who have taught that subject at that location most often and are free
    at that time, ties to the lower id.

    Most tutors are free, so the most experienced are asked first and the next
    only for sessions that still lack some, until nobody is left to ask. Intervals
    meet by tutor and day. ``materialize(df, name)`` stores what later rounds read.
    """
    known = tables.tutors.select(F.col("id").alias("tutor_id"))
    place = ["location_id", "subject_id"]
    taught = (tables.sessions.where(F.col("subject_id").isNotNull()).join(known, "tutor_id", "left_semi")
                    .groupBy(*place, "tutor_id").agg(F.count(F.lit(1)).alias("taught")))
    by_taught = Window.partitionBy(*place).orderBy(F.desc("taught"), "tutor_id")
    experienced = materialize(taught.withColumn("choice", F.row_number().over(by_taught)), "experienced")
    spans = session_spans(tables.sessions)
    busy = materialize(spans.join(known, "tutor_id", "left_semi").select(
        "tutor_id", F.col("starts").alias("busy_from"), F.col("ends").alias("busy_until"), _days_touched().alias("day")), "busy")
    session = ["session_id", *place, "starts", "ends"]
    open_ones = (spans.where(F.col("subject_id").isNotNull()).join(known, "tutor_id", "left_anti")
                      .withColumnRenamed("id", "session_id").select(*session).distinct())
    choices = experienced.groupBy(*place).agg(F.max("choice").alias("choices"))
    waiting = materialize(open_ones.join(choices, place).withColumn("found", F.lit(0)), "waiting-0")
    picked, asked, more = [], 0, FIRST_CHOICE
    while asked == 0 or not waiting.isEmpty():
        offers = waiting.join(experienced.where(F.col("choice").between(asked + 1, asked + more)), place)
        taken = (offers.select("session_id", "starts", "ends", "tutor_id", _days_touched().alias("day"))
                       .join(busy, ["tutor_id", "day"])
                       .where((F.col("busy_from") < F.col("ends")) & (F.col("starts") < F.col("busy_until")))
                       .select("session_id", "starts", "ends", "tutor_id").distinct())
        free = offers.join(taken, ["session_id", "starts", "ends", "tutor_id"], "left_anti")
        rank = F.col("found") + F.row_number().over(Window.partitionBy(*session).orderBy("choice"))
        chosen = free.withColumn("candidate_rank", rank).where(F.col("candidate_rank") <= wanted)
        picked.append(materialize(chosen.select(*session, "candidate_rank", "tutor_id", "taught"), f"picked-{len(picked)}"))
        asked, more = asked + more, more * 10
        now = picked[-1].groupBy(*session).agg(F.max("candidate_rank").alias("now"))
        waiting = materialize(waiting.where(F.col("choices") > asked).join(now, session, "left")
                                     .withColumn("found", F.coalesce("now", "found")).drop("now")
                                     .where(F.col("found") < wanted), f"waiting-{len(picked)}")
    found = picked[0]
    for more_found in picked[1:]:
        found = found.unionAll(more_found)
    return found.select("session_id", "candidate_rank", "tutor_id", "taught")


# -- demand ----------------------------------------------------------------------------------------

# The forecast learns from sessions before the first of its days, over this many days.
LEARNED_DAYS = 248
# A day counts as closed if fewer sessions were held than this part of a usual day's.
CLOSED_BELOW = 0.25
# Days' worth of an average location that every location's own rate starts from.
PRIOR_DAYS = 1.0


def _calendar(spark, first: _dt.date, last: _dt.date) -> DataFrame:
    return spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def session_demand_forecast(tables: Tables, first: _dt.date, last: _dt.date) -> DataFrame:
    """Expected sessions per location and day from ``first`` to ``last``, learned
    from sessions before ``first``.

    A Poisson model of the number of sessions, on a grid of all locations and
    days with 0 where there were none: the location's usual number times a factor
    of the weekday. Days on which next to nobody taught (holidays, breaks) would
    lower both and are left out, so the forecast holds for days that are open."""
    held = (tables.sessions.select("location_id", session_day("session_date").alias("day"))
                  .where((F.col("day") < F.lit(first)) & F.col("location_id").isNotNull()))
    locations = held.select("location_id").distinct()
    spark = tables.spark
    counts = held.groupBy("location_id", "day").agg(F.count(F.lit(1)).alias("n"))
    weekday = (F.dayofweek("day") - 1).cast("double").alias("weekday")
    days = (_calendar(spark, first - _dt.timedelta(days=LEARNED_DAYS), first - _dt.timedelta(days=1))
            .join(counts.groupBy("day").agg(F.sum("n").alias("all")), "day", "left")
            .select("day", weekday, F.coalesce("all", F.lit(0)).alias("all")))
    usual = days.groupBy("weekday").agg(F.percentile_approx("all", 0.5).alias("usual"))
    opened = days.join(usual, "weekday").where(F.col("all") >= CLOSED_BELOW * F.col("usual")).select("day", "weekday")
    # a small table of a fixed number of days beside each location
    grid = (locations.withColumn("day", F.explode(F.sequence(F.lit(first - _dt.timedelta(days=LEARNED_DAYS)),
                                                             F.lit(first - _dt.timedelta(days=1)))))
            .join(opened, "day").join(counts, ["location_id", "day"], "left")
            .select("location_id", "day", "weekday", F.coalesce("n", F.lit(0)).cast("double").alias("n")))
    totals = grid.agg(F.avg("n").alias("mean")).first()
    coming = locations.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last)))).select("location_id", "day", weekday)
    if not totals["mean"]:
        return coming.select("location_id", "day", F.lit(0.0).alias("expected_sessions"))
    level = F.log((F.sum("n") + PRIOR_DAYS * totals["mean"]) / (F.count(F.lit(1)) + PRIOR_DAYS))
    levels = grid.groupBy("location_id").agg(level.alias("level"))
    encoder = OneHotEncoder(inputCol="weekday", outputCol="features", handleInvalid="keep").fit(
        spark.range(7).select(F.col("id").cast("double").alias("weekday")))
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="n", offsetCol="level", regParam=1e-6,
                                        predictionCol="expected_sessions").fit(encoder.transform(grid.join(levels, "location_id")))
    return model.transform(encoder.transform(coming.join(levels, "location_id"))).select(
        "location_id", "day", "expected_sessions")


# -- tutors entered twice --------------------------------------------------------------------------

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"
# Names of fewer letters are only the same if they are equal.
LONG_NAME = 10


def plain_name(name: Column) -> Column:
    """Letters of a name in lower case without accents; spaces, hyphens and other
    signs are left out."""
    return F.regexp_replace(F.translate(F.lower(name), _ACCENTED, _PLAIN), r"[^\p{L}]", "")


def tutor_identity_merge(tables: Tables) -> DataFrame:
    """One row per person who teaches: ``person_id`` (the lowest of their tutor
    ids), the names entered there, all ``tutor_ids``, and the sessions, minutes
    and students reported under any of them.

    Ids belong together if first and last name are equal but for case, accents,
    spaces and signs, or if they differ in one letter of a long name and both ids
    teach mostly at the same location; also through others. A tutor without a
    first or last name stays alone. Only different names are compared, and only
    with those that share one of their two parts and the location."""
    work = tables.sessions.groupBy("tutor_id", "location_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("minutes"), F.sum("student_count").alias("students"))
    per_tutor = work.groupBy("tutor_id").agg(
        F.sum("sessions").alias("sessions"), F.sum("minutes").alias("minutes"), F.sum("students").alias("students"),
        F.max(F.struct("sessions", "location_id"))["location_id"].alias("home"))
    tutors = tables.tutors.join(per_tutor, tables.tutors.id == per_tutor.tutor_id, "left").drop("tutor_id").select(
        "*", plain_name(F.col("first_name")).alias("first"), plain_name(F.col("last_name")).alias("last"))
    named = tutors.where((F.col("first") != "") & (F.col("last") != ""))
    equal = named.groupBy("first", "last").agg(F.min("id").alias("person"))
    same = named.join(equal, ["first", "last"]).select(F.col("id").alias("a"), F.col("person").alias("b"))
    at_home = named.where(F.col("home").isNotNull()).groupBy("home", "first", "last").agg(F.min("id").alias("id"))
    other = at_home.select("home", *[F.col(c).alias(f"other_{c}") for c in ("first", "last", "id")])
    one_apart = ((F.char_length("first") + F.char_length("last") >= LONG_NAME)
                 & (F.levenshtein("first", "other_first") + F.levenshtein("last", "other_last") == 1))
    near = [at_home.join(other, (at_home.home == other.home) & (at_home[part] == other[f"other_{part}"]))
                   .where(one_apart).select(F.col("id").alias("a"), F.col("other_id").alias("b")) for part in ("first", "last")]
    persons = linked(same.unionAll(near[0]).unionAll(near[1]), "a", "b")
    merged = tutors.join(persons, tutors.id == persons.node, "left").withColumn("person_id", F.coalesce("component", "id"))
    return merged.groupBy("person_id").agg(
        F.min_by(F.struct("first_name", "last_name"), "id").alias("names"), F.sort_array(F.collect_set("id")).alias("tutor_ids"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sessions", "minutes", "students")]).select(
        "person_id", "names.first_name", "names.last_name", "tutor_ids", "sessions", "minutes", "students")
