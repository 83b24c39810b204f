"""Jobs that score with a saved bundle: their fixed fields against plain statements, and the laws of the rest.

The bundle holds small models, fitted once for these tests."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import DecisionTreeRegressor

from tests.compare import assert_same_rows
from wardlens.operators import features as feat
from wardlens.operators import models
from wardlens.plans import modeling as M
from wardlens.plans import modeling_sql as Q
from wardlens.plans import tables
from wardlens.plans.analytics import heatmap_refresh_job
from wardlens.plans.training import feature_table
from wardlens.sources.tables import read_table


@pytest.fixture(scope="module")
def own_dir(sf_dir):
    """The same tables under a path of their own, so the small models are saved apart from those of other runs."""
    folder = tempfile.mkdtemp(prefix="wardlens-test-", dir="/tmp")
    for name in os.listdir(sf_dir):
        os.symlink(os.path.join(sf_dir, name), os.path.join(folder, name))
    return folder


@pytest.fixture(scope="module")
def bundle(spark, own_dir):
    rows, stats = feature_table(spark, own_dir)
    train = rows.where("split = 'train'").checkpoint()
    small = models.Candidate("random_forest", (("trees", 8), ("depth", 6), ("min_split", 5)))
    tree = DecisionTreeRegressor(labelCol="risk_target", maxDepth=4)
    regressor = Pipeline(stages=[models.assembler(), tree]).fit(models.fit_input(train))
    frames = {name: getattr(stats, name) for name in M.STAT_NAMES}
    frames["gazetteer"] = read_table(spark, own_dir, "area_centroids")
    made = models.Bundle(models.fit_classifier(train, small), regressor, list(feat.FEATURES), frames, {})
    models.save_bundle(made, M.bundle_root(spark, own_dir), "small")
    return M.ensure_bundle(spark, own_dir)


@pytest.mark.parametrize("folder,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
@pytest.mark.parametrize("job,sql", [
    (M.area_profile_job, Q.AREA_PROFILE_SQL), (M.open_case_lookup_job, Q.OPEN_CASE_LOOKUP_SQL),
    (M.request_features_job, Q.REQUEST_FEATURES_SQL), (tables.append_audit_log_job, Q.APPEND_AUDIT_LOG_SQL)],
    ids=["area_profile", "open_case_lookup", "request_features", "append_audit_log"])
def test_matches_expected_sql(spark, request, folder, con, job, sql):
    rows = job(spark, request.getfixturevalue(folder))
    assert_same_rows(rows.drop("action"), request.getfixturevalue(con), sql)


def test_every_case_is_scored(spark, own_dir, bundle):
    rows = M.score_likelihood_job(spark, own_dir).collect()
    assert Counter(r.case_id for r in rows) == Counter(r.case_id for r in read_table(spark, own_dir, "crime_cases").collect())
    for r in rows:
        assert 0 <= r.probability <= 1 and r.likely_label == ("Crime Likely" if r.predicted else "Crime Not Likely")
        assert r.predicted == (r.probability > 0.5) or abs(r.probability - 0.5) < 1e-4


def test_top_features_are_the_most_important(spark, own_dir, bundle):
    weights = dict(models.feature_importances(bundle.classifier))
    best = sorted(weights, key=lambda name: -weights[name])[:2]
    assert [r.feature for r in M.top_features_job(spark, own_dir).collect()] == [b.replace("_", " ") for b in best]


def test_forecast_covers_every_month_and_is_compared_with_what_happened(spark, own_dir, duck, bundle):
    forecast = M.area_month_forecast_job(spark, own_dir).toPandas()
    means = {r.area: r.monthly_average for r in bundle.statistics["monthly_average"].collect()}
    for r in forecast.itertuples():
        assert r.expected_incidents == max(1, round(means.get(r.area, 50.0) * (0.65 + 0.7 * r.probability)))
    assert forecast.groupby("area").size().nunique() == 1
    result = M.forecast_backtest_job(spark, own_dir)
    assert_same_rows(result.select("area", "months", "actual_total", "mean_mae", "last_year_mae"), duck,
                     Q.FORECAST_BACKTEST_SQL)
    for r in result.collect():
        assert r.forecast_mae * r.months + 1e-6 >= abs(r.forecast_total - r.actual_total)


def test_outlook_scores_every_point_and_hour(spark, own_dir, bundle):
    rows = M.map_risk_outlook_job(spark, own_dir).collect()
    points = {(r.area, r.point_index): (r.lat, r.lng, r.top_category) for r in heatmap_refresh_job(spark, own_dir).collect()}
    hours = {dt.datetime(2025, 3, 1) + dt.timedelta(hours=h) for h in range(168)}
    seen = {}
    for r in rows:
        assert (r.lat, r.lng, r.category) == points[r.area, r.point_index] and 0 <= r.probability <= 1
        assert r.tier == ("High Risk" if r.probability >= 0.65 else "Medium Risk" if r.probability >= 0.35 else "Low Risk")
        seen.setdefault((r.area, r.point_index), set()).add(r.hour_start)
    assert len(rows) == 168 * len(points) and all(s == hours for s in seen.values()) and seen.keys() == points.keys()
