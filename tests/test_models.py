"""Model evaluation against brute force, the single-class refusal, and a save/load round trip."""

import random

import pytest
from pyspark.sql import functions as F

from wardlens.operators import features as feat
from wardlens.operators import models
from wardlens.plans.training import feature_table


def test_roc_auc_matches_pairwise_count(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), rng.choice([0.1, 0.2, 0.2, 0.5, 0.7, 0.9])) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double").repartition(5)
    got = models.roc_auc(df).first()
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(got.roc_auc - credit / (len(pos) * len(neg))) < 1e-12
    assert (got.positives, got.negatives) == (len(pos), len(neg))


def test_roc_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert models.roc_auc(df).first().roc_auc is None


def test_report_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, predicted int")
    rows = {r["class"]: r for r in models.classification_report(df).collect()}
    assert rows["Likely"].precision == 0.0 and rows["Likely"].recall == 0.0 and rows["Likely"].support == 0
    assert rows["Not Likely"].recall == 1.0 and rows["macro avg"].accuracy == 1.0


def test_regression_metrics_constant_target(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 7.0)], "target double, prediction double")
    row = models.regression_metrics(df).first()
    assert row.rows == 2 and row.mae == 1.5 and row.r2 is None


def test_candidates_are_drawn_per_family():
    cands = models.candidates()
    fams = [c.family for c in cands]
    assert fams.count("random_forest") == 4 and fams.count("randomised_trees") == 2
    assert fams.count("gradient_boosting") == 4
    assert cands == models.candidates()


def test_single_class_is_refused(spark):
    df = spark.createDataFrame([(1,), (1,)], "label int")
    with pytest.raises(ValueError):
        models.require_two_classes(df)


def test_training_refuses_one_class_labels(spark, small_dir):
    # On the smallest data every slot is dense enough, so every training label is 1.
    feats, _ = feature_table(spark, small_dir)
    with pytest.raises(ValueError):
        models.require_two_classes(feats.where("split = 'train'"))


def test_bundle_round_trip_gives_same_probabilities(spark, sf_dir, scratch):
    feats, stats = feature_table(spark, sf_dir)
    feats = feats.checkpoint()
    train = feats.where("split = 'train'")
    test = feats.where("split = 'test'")
    # A small forest: this checks saving and loading, not the search grid.
    small = models.Candidate("random_forest", (("trees", 10), ("depth", 5), ("min_split", 5)))
    clf = models.fit_classifier(train, small)
    bundle = models.Bundle(clf, None, list(feat.FEATURES), {"encoders": stats.encoders}, {"accuracy": 0.5})
    saved = models.save_bundle(bundle, scratch, "v1")
    assert models.current_bundle(spark, scratch).rstrip("/").endswith("versions/v1")
    loaded = models.load_bundle(spark, saved)
    assert loaded.regressor is None and loaded.features == list(feat.FEATURES)
    a = models.probability_of_one(clf, test).select("position", F.col("probability_1").alias("a"))
    b = models.probability_of_one(loaded.classifier, test).select("position", F.col("probability_1").alias("b"))
    joined = a.join(b, "position")
    assert joined.count() == test.count()
    assert joined.where(F.col("a") != F.col("b")).count() == 0
    assert joined.where((F.col("a") < 0) | (F.col("a") > 1)).count() == 0


def test_risk_regressor_beats_the_training_mean(spark, sf_dir):
    rows, _ = feature_table(spark, sf_dir)
    rows = rows.checkpoint()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    mean = train.agg(F.avg("risk_target")).first()[0]
    scored = models.predict_risk(models.fit_regressor(train), test)
    error, plain = scored.agg(F.avg(F.abs(F.col("risk_target") - F.col("predicted_risk"))),
                              F.avg(F.abs(F.col("risk_target") - mean))).first()
    assert error < plain


def test_unfinished_version_is_not_current(spark, scratch):
    spark.range(1).select(F.lit("{}")).write.text(f"{scratch}/versions/v1/metrics")
    spark.range(1).write.parquet(f"{scratch}/versions/v2/classifier")
    assert models.current_bundle(spark, scratch).endswith("versions/v1")


def test_fit_input_counts_equal_rows_together(spark):
    columns = ", ".join(f"{c} double" for c in feat.FEATURES)
    rows = [(1, 60, 4, *[1.0] * 11)] * 5 + [(0, 20, 1, *[2.0] * 11)]
    got = models.fit_input(spark.createDataFrame(rows, f"label int, risk_target int, density long, {columns}"))
    assert sorted((r.label, r.rows, r.slot_weight) for r in got.collect()) == [(0, 1.0, 1.0), (1, 5.0, 0.25)]


def test_a_forest_is_fitted_as_smaller_ones_on_all_rows(spark):
    rows = spark.range(400).select((F.col("id") % 2).cast("int").alias("label"), F.lit(1).alias("density"),
                                   F.lit(0).alias("risk_target"), *[(F.col("id") % 40 + i).cast("double").alias(c)
                                                                    for i, c in enumerate(feat.FEATURES)])
    forest = models.Candidate("random_forest", (("trees", 7), ("depth", 6), ("min_split", 2)))
    fitted = models.fit_classifier(rows, forest)
    parts = fitted.stages[1:]
    assert len(parts) == models.cores_beside_regressor(spark) > 1 and sum(m.getNumTrees for m in parts) == 7
    scored = models.probability_of_one(fitted, rows)
    assert scored.columns == [*rows.columns, "probability_1"]
    # The probability is the mean over all trees, however they are divided among the parts.
    vectors = models.assembler().transform(models.model_input(rows)).select("features").distinct().collect()
    trees = [t for m in parts for t in m.trees]
    want = sorted(sum(t.predictProbability(v.features)[1] for t in trees) / 7 for v in vectors)
    got = sorted(r[0] for r in scored.select(*feat.FEATURES, "probability_1").distinct().select("probability_1").collect())
    assert got == pytest.approx(want)
    assert sum(w for _, w in models.feature_importances(fitted)) == pytest.approx(1)
