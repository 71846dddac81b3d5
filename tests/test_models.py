"""Models: held-out quality, saved models and the training cut-off."""


import pytest
from pyspark.sql import functions as F

from markbook.plans import models as M
from markbook.sources.tables import Tables


@pytest.fixture(scope="module")
def absence(spark, sf_odd, tmp_path_factory):
    tables = Tables.load(spark, sf_odd)
    model_dir = str(tmp_path_factory.mktemp("absence"))
    return tables, model_dir, M.absence_risk_model(tables, model_dir)


def test_absence_quality_on_later_rows(absence, spark):
    _, model_dir, _ = absence
    q = spark.read.parquet(f"{model_dir}/quality").first()
    assert q["auc"] >= 0.62
    assert abs(q["mean_probability"] - q["absent_share"]) <= 0.03


def test_absence_scores_every_later_row_once(absence):
    tables, _, scored = absence
    later = (tables.session_students.dropDuplicates(["id"])
             .join(tables.sessions.select(F.col("id").alias("_sid"), "session_date"),
                   F.col("session_id") == F.col("_sid"))
             .where(F.to_date("session_date") >= F.lit(M.ABSENCE_CUTOFF)))
    ids = [r["id"] for r in scored.collect()]
    assert len(ids) == len(set(ids)) == later.count()
    assert scored.where((F.col("absence_probability") < 0)
                        | (F.col("absence_probability") > 1)).count() == 0


def test_training_ignores_later_rows(absence, spark):
    tables, model_dir, _ = absence
    stats = spark.read.parquet(f"{model_dir}/stats/student")
    train = (tables.session_students.dropDuplicates(["id"])
             .join(tables.sessions.select(F.col("id").alias("_sid"), "session_date"),
                   F.col("session_id") == F.col("_sid"))
             .where((F.to_date("session_date") < F.lit(M.ABSENCE_CUTOFF))
                    & F.col("absent").isNotNull()))
    assert stats.agg(F.sum("n")).first()[0] == train.count()


def test_saved_model_rescores_without_training(absence, spark):
    tables, model_dir, scored = absence
    again = M.score_absence_risk(tables, model_dir).select("id", F.col("absence_probability").alias("p2"))
    joined = scored.join(again, "id")
    assert joined.count() == scored.count()
    assert joined.where(F.abs(F.col("absence_probability") - F.col("p2")) > 1e-9).count() == 0


def test_absence_model_reads_the_attendance_once(spark, sf_small, tmp_path):
    tables, read = Tables.load(spark, sf_small), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    marks = tables.session_students
    M.absence_risk_model(tables.with_table("session_students", marks.mapInArrow(counted, marks.schema)), str(tmp_path))
    assert read.value == marks.count()


def test_forecast_beats_last_score_on_held_out_pairs(spark, sf_odd, tmp_path):
    tables = Tables.load(spark, sf_odd)
    out = M.score_forecast_model(tables, str(tmp_path))
    q = spark.read.parquet(f"{tmp_path}/quality").first()
    assert q["holdout_pairs"] > 0 and q["model_rmse"] < q["last_score_rmse"]
    assert out.select("student_id", "subject_id").distinct().count() == out.count()


def test_a_row_does_not_see_its_own_label(spark):
    base = [(i, i % 3, 1 if i % 4 else None, None if i % 5 else 2, 2, float(i % 2)) for i in range(40)]
    schema = "id long, student_id long, location_id long, grade_level long, weekday int, label double"

    def features(rows):
        train = spark.createDataFrame(rows, schema)
        stats = {name: train.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("label").alias("k"))
                 for name, keys in M.ABSENCE_GROUPS.items()}
        return {r["id"]: tuple(r) for r in M._with_rates(train, stats, 0.2, True).select("id", *M.FEATURES).collect()}

    before = features(base)
    flipped = [(*r[:5], 1 - r[5]) if r[0] == 7 else r for r in base]
    after = features(flipped)
    assert len(before) == 40 and before[7] == pytest.approx(after[7]) and before[8] != pytest.approx(after[8])
