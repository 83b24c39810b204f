"""Training-data jobs against their expected-result SQL, plus the properties the split and labels must keep."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wardlens.functions.time import incident_hour
from wardlens.operators import features, splits
from wardlens.plans import training as J
from wardlens.plans import training_sql as Q

CASES = [
    (J.incident_ingest_job, Q.INCIDENT_INGEST_SQL),
    (J.chronological_split_job, Q.CHRONOLOGICAL_SPLIT_SQL),
    (J.slot_density_job, Q.SLOT_DENSITY_SQL),
    (J.density_label_job, Q.DENSITY_LABEL_SQL),
    (J.encode_categories_job, Q.ENCODE_CATEGORIES_SQL),
    (J.area_frequency_job, Q.AREA_FREQUENCY_SQL),
    (J.recency_weight_job, Q.RECENCY_WEIGHT_SQL),
    (J.trend_score_job, Q.TREND_SCORE_SQL),
    (J.latest_trend_job, Q.LATEST_TREND_SQL),
    (J.training_features_job, Q.TRAINING_FEATURES_SQL),
    (J.risk_target_job, Q.RISK_TARGET_SQL),
    (J.time_series_folds_job, Q.TIME_SERIES_FOLDS_SQL),
    (J.export_aggregates_job, Q.EXPORT_AGGREGATES_SQL),
    (J.model_input_drift_job, Q.MODEL_INPUT_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_train_precedes_test(spark, sf_dir):
    base = J.chronological_split_job(spark, sf_dir)
    bounds = base.groupBy("split").agg(F.min("incident_ts").alias("lo"), F.max("incident_ts").alias("hi"))
    b = {r["split"]: r for r in bounds.collect()}
    assert b["train"]["hi"] <= b["test"]["lo"]


def test_positions_do_not_depend_on_partitioning(spark, sf_dir):
    clean = J.clean_incidents(spark, sf_dir)
    a = splits.chronological_split(clean.repartition(3)).select("position", "case_id", "split")
    b = splits.chronological_split(clean.repartition(11)).select("position", "case_id", "split")
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_stratified_sample_quota_and_uniqueness(spark):
    rows = [(i, 1 if i % 10 < 3 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "position long, label int")
    out = splits.stratified_sample(df, size=101, seed=7)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    # 101 * 700 / 1000 = 70.7 and 101 * 300 / 1000 = 30.3: the larger remainder (label 0) gets the extra row.
    assert counts == {0: 71, 1: 30}
    assert out.select("position").distinct().count() == 101
    again = splits.stratified_sample(df, size=101, seed=7)
    assert out.exceptAll(again).count() == 0


def test_stratified_sample_keeps_all_rows_when_small(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(50)], "position long, label int")
    assert splits.stratified_sample(df, size=100).count() == 50


def test_fold_bounds_for_ten_rows(spark):
    n = spark.createDataFrame([(10,)], "n long")
    got = {(r.fold, r.role): (r.first_position, r.last_position) for r in splits.time_series_folds(n).collect()}
    assert got[(0, "validate")] == (4, 5) and got[(1, "validate")] == (6, 7) and got[(2, "validate")] == (8, 9)
    assert got[(2, "train")] == (0, 7)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_training_rows_equal_the_train_split(spark, request, folder):
    d = request.getfixturevalue(folder)
    clean = J.clean_incidents(spark, d)
    by_sort = splits.chronological_split(clean).where("split = 'train'").drop("position", "split")
    by_days = splits.training_rows(clean)
    assert by_sort.count() == by_days.count()
    assert by_sort.exceptAll(by_days).count() == 0


def test_split_is_read_by_column(spark, sf_dir, capsys):
    J.training_base(spark, sf_dir).select("position", "area").explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "premises" not in plan


def test_incident_time_is_parsed_once(spark, capsys):
    times = spark.createDataFrame([(t,) for t in ("21:30", " 930 ", "0030", "-0.5", "1e3", "noon", "", None, "7.9", "99999999999999999999")],
                                  "t string")
    hours = times.select(incident_hour("t").alias("hour"))
    assert [r.hour for r in hours.collect()] == [21, 9, 23, 0, 12, 12, 12, 12, 7, 23]
    hours.explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1


def test_small_statistics_are_joined_without_moving_the_incidents(spark):
    rows = [(i, "train" if i < 8 else "test", f"area {i % 2}", "Theft", 2024, 1 + i % 3, 9, 2) for i in range(10)]
    base = spark.createDataFrame(rows, "case_id long, split string, area string, category string, year int, month int, "
                                       "hour int, day_of_week int").checkpoint()
    gazetteer = spark.createDataFrame([("area 0", 31.5, 74.3)], "area string, lat double, lng double").checkpoint()
    got = features.training_features(features.density_label(base), gazetteer)
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 10
