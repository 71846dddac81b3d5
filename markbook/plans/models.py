"""Learned models over attendance and results (Spark ML, JVM-side).

Features are built from grouped aggregates (counts and sums per student,
weekday, location...), which Spark pre-combines on the map side, so a very
busy key (the shared walk-in account) never gathers its rows in one task.
Each trained model is saved with its feature tables so scoring can be rerun
without retraining, and its quality figures are written beside it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.columns import session_day
from markbook.operators.extracts import attendance_rows
from markbook.plans.scores import normalized_scores
from markbook.sources.csv_export import remove_own_folder
from markbook.sources.tables import Tables

# Attendance before this day trains the absence model; later rows are scored.
ABSENCE_CUTOFF = _dt.date(2025, 5, 1)
# Weight (in marks) of the overall absence rate when smoothing a group's rate.
PRIOR_MARKS = 10.0
ABSENCE_GROUPS = {
    "student": ["student_id"],
    "weekday": ["weekday"],
    "student_weekday": ["student_id", "weekday"],
    "location": ["location_id"],
    "grade": ["grade_level"],
}


def _attendance_features_base(tables: Tables) -> DataFrame:
    att = attendance_rows(tables.session_students)
    se = (tables.sessions.where(F.col("session_date").isNotNull())
                .select(F.col("id").alias("_sid"), "session_date", "location_id"))
    st = tables.students.select(F.col("id").alias("_stid"), "grade_level")
    rows = (att.join(se, att.session_id == se._sid, "inner")
               .join(st, att.student_id == st._stid, "left"))
    return rows.select("id", "student_id", "location_id", "grade_level", "absent",
                       session_day("session_date").alias("day"),
                       F.dayofweek("session_date").alias("weekday"))


def _logit(p):
    eps = F.lit(1e-4)
    q = F.least(F.greatest(p, eps), F.lit(1.0) - eps)
    return F.log(q / (F.lit(1.0) - q))


def _with_rates(rows: DataFrame, stats: dict[str, DataFrame], prior: float,
                leave_one_out: bool) -> DataFrame:
    """Add a smoothed absence-rate feature per group; training rows leave
    their own label out of their group's rate. Rows without a grade or location
    are a group like any other."""
    out = rows
    for name, keys in ABSENCE_GROUPS.items():
        s = stats[name].select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                               F.col("n").alias(f"_n_{name}"), F.col("k").alias(f"_k_{name}"))
        same = F.lit(True)
        for key in keys:
            same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
        out = out.join(s, same, "left").drop(*[f"_of_{k}" for k in keys])
        n = F.coalesce(F.col(f"_n_{name}"), F.lit(0.0))
        k = F.coalesce(F.col(f"_k_{name}"), F.lit(0.0))
        if leave_one_out:
            y = F.col("label")
            n, k = n - F.lit(1.0), k - y
        rate = (k + F.lit(PRIOR_MARKS * prior)) / (n + F.lit(PRIOR_MARKS))
        out = out.withColumn(f"f_{name}", _logit(rate)).withColumn(
            f"f_log_n_{name}", F.log1p(F.greatest(n, F.lit(0.0))))
        out = out.drop(f"_n_{name}", f"_k_{name}")
    return out


FEATURES = [f"f_{n}" for n in ABSENCE_GROUPS] + [f"f_log_n_{n}" for n in ABSENCE_GROUPS]


def train_absence_model(base: DataFrame, model_dir: str, cutoff: _dt.date = ABSENCE_CUTOFF) -> None:
    """Train on labelled attendance before ``cutoff`` and save the model (the
    fitted pipeline, the per-group statistics and the prior) under ``model_dir``.
    ``base``, the attendance with its sessions and grades, is read several times."""
    spark = base.sparkSession
    train = (base.where((F.col("day") < F.lit(cutoff)) & F.col("absent").isNotNull())
                 .withColumn("label", F.col("absent").cast("double")))
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    for name, keys in ABSENCE_GROUPS.items():
        (train.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"),
                                  F.sum("label").alias("k"))
              .write.parquet(f"{model_dir}/stats/{name}"))
    spark.createDataFrame([(float(prior), cutoff)], "prior double, cutoff date").write.parquet(
        f"{model_dir}/prior")
    stats = {n: spark.read.parquet(f"{model_dir}/stats/{n}") for n in ABSENCE_GROUPS}
    _with_rates(train, stats, prior, leave_one_out=True).select("label", *FEATURES).write.parquet(
        f"{model_dir}/training_features")
    features = spark.read.parquet(f"{model_dir}/training_features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=1e-3)])
    pipeline.fit(features).save(f"{model_dir}/pipeline")


def score_absence_risk(tables: Tables, model_dir: str, base: DataFrame | None = None) -> DataFrame:
    """Absence probability of every attendance row on or after the model's cutoff
    day, labelled or not, with the saved model. ``base`` is the attendance with its
    sessions and grades, if at hand."""
    spark = tables.spark
    meta = spark.read.parquet(f"{model_dir}/prior").first()
    stats = {n: spark.read.parquet(f"{model_dir}/stats/{n}") for n in ABSENCE_GROUPS}
    rows = (_attendance_features_base(tables) if base is None else base).where(F.col("day") >= F.lit(meta["cutoff"]))
    features = _with_rates(rows, stats, meta["prior"], leave_one_out=False)
    scored = PipelineModel.load(f"{model_dir}/pipeline").transform(features)
    return scored.select("id", "absent",
                         vector_to_array(F.col("probability"))[1].alias("absence_probability"))


def absence_quality(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve and calibration over the labelled scored rows."""
    labelled = scored.where(F.col("absent").isNotNull()).withColumn(
        "label", F.col("absent").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="absence_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(labelled)
    agg = labelled.agg(F.count(F.lit(1)).alias("rows"), F.avg("absence_probability").alias("mean_p"),
                       F.avg("label").alias("share")).first()
    return scored.sparkSession.createDataFrame(
        [(float(auc), agg["rows"], agg["mean_p"], agg["share"])],
        "auc double, labelled_rows bigint, mean_probability double, absent_share double")


def absence_risk_model(tables: Tables, model_dir: str) -> DataFrame:
    """Train, save, score every later attendance row and save the quality figures.

    The attendance is joined with its sessions and grades once, and kept while the
    model's statistics, training and scores read it."""
    work, path = f"{model_dir}/_work", f"{model_dir}/scores"
    _attendance_features_base(tables).write.parquet(work)
    base = tables.spark.read.parquet(work)
    train_absence_model(base, model_dir)
    score_absence_risk(tables, model_dir, base).write.parquet(path)
    remove_own_folder(tables.spark, work)
    stored = tables.spark.read.parquet(path)
    absence_quality(stored).write.parquet(f"{model_dir}/quality")
    return stored.select("id", "absence_probability")


# -- next-score forecast -------------------------------------------------------------------------

FORECAST_FEATURES = ["prev_results", "prev_mean", "prev_last", "prev_std", "prev_min", "prev_max"]
HOLDOUT_BUCKETS = 5


def _scored_results(tables: Tables) -> DataFrame:
    ns = normalized_scores(tables).where(F.col("normalized_score").isNotNull()
                                         & F.col("subject_id").isNotNull())
    se = (tables.sessions.where(F.col("session_date").isNotNull())
                .select(F.col("id").alias("_sid"), "session_date"))
    return ns.join(se, ns.session_id == se._sid, "inner").select(
        "student_id", "subject_id", "session_id", "assessment_id", "session_date",
        "normalized_score")


def _history(results: DataFrame) -> DataFrame:
    """Per student and subject: aggregate features of the given results."""
    order = F.struct("session_date", "session_id", "assessment_id")
    return results.groupBy("student_id", "subject_id").agg(
        F.count(F.lit(1)).cast("double").alias("prev_results"),
        F.avg("normalized_score").alias("prev_mean"),
        F.max_by("normalized_score", order).alias("prev_last"),
        F.coalesce(F.stddev_pop("normalized_score"), F.lit(0.0)).alias("prev_std"),
        F.min("normalized_score").alias("prev_min"), F.max("normalized_score").alias("prev_max"))


def score_forecast_model(tables: Tables, model_dir: str) -> DataFrame:
    """Forecast each student's next normalized score in each subject.

    Training pairs come from a time split at the 80th percentile of result
    times: history features from results before it, and as the target the
    first result after it. A fifth of the (student, subject) pairs, chosen by
    hash, is held out; the held-out error of the model and of the last-score
    baseline are saved with the model. The forecast uses each pair's whole
    history.
    """
    spark = tables.spark
    results = _scored_results(tables)
    cut = results.select(F.percentile_approx(F.unix_micros(F.col("session_date").cast("timestamp")),
                                             0.8).alias("c")).first()["c"]
    if cut is None:
        return spark.createDataFrame([], "student_id bigint, subject_id bigint, results bigint, "
                                         "last_score double, forecast double")
    micros = F.unix_micros(F.col("session_date").cast("timestamp"))
    before = results.where(micros < F.lit(cut))
    after = results.where(micros >= F.lit(cut))
    target = after.groupBy("student_id", "subject_id").agg(
        F.min_by("normalized_score", F.struct("session_date", "session_id", "assessment_id"))
        .alias("label"))
    pairs = _history(before).join(target, ["student_id", "subject_id"], "inner").withColumn(
        "_holdout", F.pmod(F.xxhash64("student_id", "subject_id"), F.lit(HOLDOUT_BUCKETS)) == 0)
    pairs.write.parquet(f"{model_dir}/pairs")
    pairs = spark.read.parquet(f"{model_dir}/pairs")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1)])
    model = pipeline.fit(pairs.where(~F.col("_holdout")))
    model.save(f"{model_dir}/pipeline")
    held = model.transform(pairs.where(F.col("_holdout")))
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction",
                               metricName="rmse")
    n_held = held.count()
    model_rmse = rmse.evaluate(held) if n_held else None
    base_rmse = rmse.evaluate(held.withColumn("prediction", F.col("prev_last"))) if n_held else None
    spark.createDataFrame([(n_held, model_rmse, base_rmse)],
                          "holdout_pairs bigint, model_rmse double, last_score_rmse double"
                          ).write.parquet(f"{model_dir}/quality")
    current = _history(results)
    forecast = PipelineModel.load(f"{model_dir}/pipeline").transform(current)
    return forecast.select("student_id", "subject_id",
                           F.col("prev_results").cast("bigint").alias("results"),
                           F.col("prev_last").alias("last_score"),
                           F.col("prediction").alias("forecast"))
