"""Assessment score analytics.

Results are ``assessments_students`` rows with identical rows counted once.
The normalized score is the report's percentage of the test's maximum
(``functions.normalized_score``). Per-group picks such as "latest result" use
``max`` over a struct (partial aggregation, no sort of a whole group), and
quantiles use Spark's mergeable approximate-percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.columns import normalized_score
from markbook.operators.extracts import result_rows, student_assessments
from markbook.sources.tables import Tables

# Sketch accuracy of the quantile estimates: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def normalized_scores(tables: Tables) -> DataFrame:
    """Every distinct result with its test's maximum and normalized score."""
    res = result_rows(tables.assessments_students)
    te = tables.assessments.select(F.col("id").alias("_test_id"), "max_score")
    joined = res.join(te, res.assessment_id == te._test_id, "left")
    return joined.select("student_id", "assessment_id", "session_id", "subject_id", "score",
                         "max_score", normalized_score("score", "max_score").alias("normalized_score"))


def _scored(tables: Tables) -> DataFrame:
    return normalized_scores(tables).where(F.col("normalized_score").isNotNull())


def assessment_score_summary(tables: Tables) -> DataFrame:
    """Per test id found in the results: results, results with a usable
    percentage, and the mean, lowest and highest normalized score."""
    return normalized_scores(tables).groupBy("assessment_id").agg(
        F.count(F.lit(1)).alias("results"), F.count("normalized_score").alias("scored"),
        F.avg("normalized_score").alias("mean_normalized"),
        F.min("normalized_score").alias("min_normalized"),
        F.max("normalized_score").alias("max_normalized"))


def pre_post_score_gain(tables: Tables) -> DataFrame:
    """Per student and subject with both stages: pre-test and post-test result
    counts and mean normalized scores, and the gain from pre to post."""
    te = tables.assessments.select(F.col("id").alias("assessment_id"), "pre", "post")
    rows = _scored(tables).where(F.col("subject_id").isNotNull()).join(te, "assessment_id", "inner")
    is_pre, is_post = F.coalesce("pre", F.lit(False)), F.coalesce("post", F.lit(False))
    agg = rows.groupBy("student_id", "subject_id").agg(
        F.count_if(is_pre).alias("pre_results"), F.count_if(is_post).alias("post_results"),
        F.avg(F.when(is_pre, F.col("normalized_score"))).alias("pre_mean"),
        F.avg(F.when(is_post, F.col("normalized_score"))).alias("post_mean"))
    return (agg.where((F.col("pre_results") > 0) & (F.col("post_results") > 0))
               .withColumn("gain", F.col("post_mean") - F.col("pre_mean")))


def score_by_grade_level(tables: Tables) -> DataFrame:
    """Per grade level and subject title (nulls their own groups): scored results,
    distinct students and the mean normalized score."""
    ext = student_assessments(tables).withColumn(
        "normalized_score", normalized_score("score", "max_score")).where(
        F.col("normalized_score").isNotNull())
    grades = tables.students.select(F.col("id").alias("_sid"), "grade_level")
    rows = ext.join(grades, ext.id == grades._sid, "inner")
    return rows.groupBy("grade_level", "subject_title").agg(
        F.count(F.lit(1)).alias("results"), F.countDistinct("id").alias("students"),
        F.avg("normalized_score").alias("mean_normalized"))


def score_quantiles_by_assessment(tables: Tables) -> DataFrame:
    """Per test: exact number of scored results and approximate median and 90th
    percentile of the normalized scores (each an actual score)."""
    agg = _scored(tables).groupBy("assessment_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.percentile_approx("normalized_score", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("assessment_id", "scored", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


def latest_score_per_student_subject(tables: Tables) -> DataFrame:
    """Per student and subject: the result of the latest dated session (ties to
    the higher session id, then test id, then score, null lowest)."""
    res = result_rows(tables.assessments_students).where(F.col("subject_id").isNotNull())
    se = (tables.sessions.where(F.col("session_date").isNotNull())
                .select(F.col("id").alias("_sid"), "session_date"))
    rows = res.join(se, res.session_id == se._sid, "inner")
    best = rows.groupBy("student_id", "subject_id").agg(
        F.max(F.struct("session_date", "session_id", "assessment_id", "score")).alias("_b"))
    te = tables.assessments.select(F.col("id").alias("_test_id"), "max_score")
    picked = best.select("student_id", "subject_id", "_b.*")
    joined = picked.join(te, picked.assessment_id == te._test_id, "left")
    return joined.select("student_id", "subject_id", "session_id", "assessment_id", "session_date",
                         "score", normalized_score("score", "max_score").alias("normalized_score"))


def scores_out_of_range(tables: Tables) -> DataFrame:
    """Results that cannot be normalized or exceed the maximum, with the first
    problem found: no_test, no_max, over_max or negative."""
    res = result_rows(tables.assessments_students)
    te = tables.assessments.select(F.col("id").alias("_test_id"), "max_score")
    rows = res.join(te, res.assessment_id == te._test_id, "left")
    problem = (F.when(F.col("_test_id").isNull(), F.lit("no_test"))
                .when(F.col("max_score").isNull() | (F.col("max_score") == 0), F.lit("no_max"))
                .when(F.col("score") > F.col("max_score"), F.lit("over_max"))
                .when(F.col("score") < 0, F.lit("negative")))
    return (rows.select("student_id", "assessment_id", "session_id", "score", "max_score",
                        problem.alias("problem"))
                .where(F.col("problem").isNotNull()))


def results_without_attendance(tables: Tables) -> DataFrame:
    """Results whose student has no attendance row in that session, flagged by
    whether the student and the session exist."""
    res = result_rows(tables.assessments_students)
    marks = tables.session_students.select("student_id", "session_id").distinct()
    orphans = res.join(marks, ["student_id", "session_id"], "left_anti")
    st = tables.students.select(F.col("id").alias("_stid"))
    se = tables.sessions.select(F.col("id").alias("_sid"))
    rows = (orphans.join(st, orphans.student_id == st._stid, "left")
                   .join(se, orphans.session_id == se._sid, "left"))
    return rows.select("student_id", "assessment_id", "session_id", "subject_id", "score",
                       F.col("_stid").isNotNull().alias("student_known"),
                       F.col("_sid").isNotNull().alias("session_known"))


def score_by_location_subject(tables: Tables) -> DataFrame:
    """Per session location and result subject (null its own group): scored
    results, distinct students and the mean normalized score."""
    se = tables.sessions.select(F.col("id").alias("_sid"), "location_id")
    scored = _scored(tables)
    rows = scored.join(se, scored.session_id == se._sid, "inner")
    return rows.groupBy("location_id", "subject_id").agg(
        F.count(F.lit(1)).alias("results"), F.countDistinct("student_id").alias("students"),
        F.avg("normalized_score").alias("mean_normalized"))
