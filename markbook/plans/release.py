"""Data about students that may leave the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.columns import count_true, normalized_score, sum_or_zero
from markbook.operators.extracts import student_assessments, student_sessions
from markbook.sources.tables import Tables

# Students who must at least share a grade level and location.
FEWEST = 10


def student_figures(tables: Tables) -> DataFrame:
    """Per student with attendance, without names or ids: grade level, the location
    of most of their marks (the lowest of several), and their attendance and results."""
    per_location = (student_sessions(tables, with_dims=True)
                    .groupBy("id", "grade_level", F.col("_f_location_id").alias("location_id"))
                    .agg(F.count(F.lit(1)).alias("marks"), count_true("absent").alias("absences"),
                         sum_or_zero("duration").alias("minutes")))
    attended = per_location.groupBy("id", "grade_level").agg(
        F.min(F.struct((-F.col("marks")).alias("fewer"), "location_id"))["location_id"].alias("location_id"),
        *[F.sum(c).alias(c) for c in ("marks", "absences", "minutes")])
    score = normalized_score("score", "max_score")
    scored = (student_assessments(tables).select("id", score.alias("score")).where(F.col("score").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("results"), F.avg("score").alias("mean_score")))
    return attended.join(scored, "id", "left").select(
        "grade_level", "location_id", "marks", "absences", "minutes",
        F.coalesce("results", F.lit(0)).cast("bigint").alias("results"), "mean_score")


def withheld(figures: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """``figures`` with values taken out until at least ``fewest`` rows share each
    grade level and location, null counting as a value: first the location of rarer
    pairs, then the grade level of rows without location, then rows with neither.

    What goes is decided on the number of rows of each pair, a small table. Rows
    are in the order of their values, which tells nothing else about them."""
    place = F.when(F.col("n") >= fewest, F.col("location_id"))
    pairs = figures.groupBy("grade_level", "location_id").agg(F.count(F.lit(1)).alias("n")).withColumn("place", place)
    of_grade = F.sum("n").over(Window.partitionBy("grade_level", F.col("place").isNull()))
    pairs = pairs.withColumn("grade", F.when(F.col("place").isNotNull() | (of_grade >= fewest), F.col("grade_level")))
    neither = F.col("place").isNull() & F.col("grade").isNull()
    pairs = pairs.withColumn("alike", F.sum("n").over(Window.partitionBy(neither))).where(~neither | (F.col("alike") >= fewest))
    pairs = pairs.select(F.col("grade_level").alias("_grade"), F.col("location_id").alias("_location"), "grade", "place")
    same = figures.grade_level.eqNullSafe(pairs["_grade"]) & figures.location_id.eqNullSafe(pairs["_location"])
    released = figures.join(pairs, same).select(
        F.col("grade").alias("grade_level"), F.col("place").alias("location_id"),
        *[c for c in figures.columns if c not in ("grade_level", "location_id")])
    return released.orderBy(*released.columns)
