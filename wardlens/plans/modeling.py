"""Model jobs: train and evaluate, save and load the bundle, and score scenario tables with it.

``train_models`` builds the whole training plan (clean → split → labels →
features) lazily, checkpoints the feature table once, tunes on a stratified
sample, fits on every training row and evaluates on the later hold-out. The
scoring jobs load the saved bundle (training it first when the folder is
empty) and score whole tables in one pass.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import answers, backtest, hotspots, models, risk, search, splits
from wardlens.operators import features as feat
from wardlens.operators.positions import with_positions
from wardlens.plans.analytics import heatmap_cells_job
from wardlens.plans.chat import EXAMPLE_HOUR_AS_OF, alias_pairs
from wardlens.plans.training import clean_incidents, export_aggregates, feature_table, train_part
from wardlens.session import work_path
from wardlens.sources.metrics import metrics_report
from wardlens.sources.tables import read_table, table_stamp

TUNING_ROWS = 40000
EXAMPLE_AS_OF = dt.datetime(2025, 3, 1, 12, 0)
OUTLOOK_FROM = dt.datetime(2025, 3, 1)

STAT_NAMES = ("encoders", "slots", "threshold", "area_frequency", "reference_year", "monthly", "area_totals",
              "top_category", "monthly_average", "latest_trend")


class LoadedStatistics(feat.FittedStatistics):
    """Fitted statistics read back from a bundle instead of refitted."""

    def __init__(self, frames: dict[str, DataFrame]):
        for name in STAT_NAMES:
            setattr(self, name, frames[name])


def bundle_root(spark: SparkSession, data_dir: str) -> str:
    """The bundle folder, under the shared folder, for models trained on what ``data_dir`` holds now."""
    return work_path(spark, "models", table_stamp(spark, data_dir, "incident_reports", "area_centroids"))


def tuning_sample(train: DataFrame, size: int = TUNING_ROWS) -> DataFrame:
    """Stratified sample of training rows with ``rank`` 0..m-1 in time order."""
    picked = splits.stratified_sample(train.select("position", "label"), size=size).select("position")
    rows = train.join(picked, "position")
    return with_positions(rows, [F.col("position")], position_col="rank")


def train_models(spark: SparkSession, data_dir: str, root: str, version: str | None = None,
                 cands: list | None = None, boosted_regressor: bool = True):
    """Fit, evaluate and save; returns (one-row metrics DataFrame, selection table)."""
    feats, stats = feature_table(spark, data_dir)
    feats = feats.checkpoint()
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    models.require_two_classes(train)
    with ThreadPoolExecutor(max_workers=1) as pool:  # the regressor needs no search, so it is fitted beside it
        fit = pool.submit(models.fit_regressor, train, boosted_regressor)
        selection = models.select_model(tuning_sample(train), cands).checkpoint()
        chosen = models.candidate_from(selection.where("selected").first())
        classifier = models.fit_classifier(train, chosen)
        regressor = fit.result()
    scored = models.probability_of_one(classifier, test).select(
        "label", "probability_1", (F.col("probability_1") > 0.5).cast("int").alias("predicted")).checkpoint()
    counts = models.classification_counts(scored).first()
    auc = models.roc_auc(scored, score="probability_1").first()
    reg = models.regression_metrics(models.predict_risk(regressor, test), target="risk_target",
                                    prediction="predicted_risk").first()
    head = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share"),
                     F.first("threshold").alias("thr")).first()
    n_test = counts.tp + counts.fp + counts.fn + counts.tn
    precision = counts.tp / (counts.tp + counts.fp) if counts.tp + counts.fp else 0.0
    recall = counts.tp / (counts.tp + counts.fn) if counts.tp + counts.fn else 0.0
    record = dict(
        n_train=int(head.n), n_test=int(n_test), density_threshold=float(head.thr), positive_share=float(head.share),
        accuracy=(counts.tp + counts.tn) / n_test if n_test else 0.0, precision=precision, recall=recall,
        f1=2 * precision * recall / (precision + recall) if precision + recall else 0.0,
        roc_auc=auc.roc_auc, risk_mae=float(reg.mae), risk_r2=reg.r2,
        selected_model=f"{chosen.family}({chosen.settings})",
        timestamp=dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds"),
        risk_regressor={"mae": float(reg.mae), "r2": reg.r2})
    frames = {name: getattr(stats, name) for name in STAT_NAMES}
    frames["gazetteer"] = read_table(spark, data_dir, "area_centroids")
    frames["selection"] = selection
    version = version or dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%d%H%M%S%f")
    export_aggregates(train, f"{root}/versions/{version}/aggregates")
    models.save_bundle(models.Bundle(classifier, regressor, list(feat.FEATURES), frames, record), root, version)
    cols = ("n_train", "n_test", "density_threshold", "positive_share", "accuracy", "precision", "recall", "f1",
            "roc_auc", "risk_mae", "risk_r2", "selected_model")
    out = spark.createDataFrame(
        [tuple(record[c] for c in cols)],
        "n_train bigint, n_test bigint, density_threshold double, positive_share double, accuracy double, "
        "precision double, recall double, f1 double, roc_auc double, risk_mae double, risk_r2 double, "
        "selected_model string")
    return out, selection


def train_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = train_models(spark, data_dir, bundle_root(spark, data_dir))
    return out


def ensure_bundle(spark: SparkSession, data_dir: str) -> models.Bundle:
    """Load the current bundle for ``data_dir``, training it first when none is saved."""
    root = bundle_root(spark, data_dir)
    current = models.current_bundle(spark, root)
    if current is None:
        train_models(spark, data_dir, root)
        current = models.current_bundle(spark, root)
    return models.load_bundle(spark, current)


def bundle_statistics(bundle: models.Bundle) -> LoadedStatistics:
    return LoadedStatistics(bundle.statistics)


def select_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate table of the model search: from the current bundle or, without one, from a new search."""
    current = models.current_bundle(spark, bundle_root(spark, data_dir))
    if current:
        return models.load_bundle(spark, current).statistics["selection"]
    feats, _ = feature_table(spark, data_dir)
    train = feats.where(F.col("split") == "train").checkpoint()
    models.require_two_classes(train)
    return models.select_model(tuning_sample(train))


def yearly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the likelihood model holds up over time: each year scored by a model of the years before."""
    return backtest.yearly_backtest(clean_incidents(spark, data_dir).checkpoint(),
                                    read_table(spark, data_dir, "area_centroids"))


def _test_rows(spark, data_dir):
    feats, _ = feature_table(spark, data_dir)
    return feats.where(F.col("split") == "test")


def train_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = ensure_bundle(spark, data_dir)
    scored = models.probability_of_one(bundle.classifier, _test_rows(spark, data_dir))
    return scored.select("position", F.col("probability_1").alias("probability"),
                         (F.col("probability_1") > 0.5).cast("int").alias("predicted"))


def train_risk_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted risk of the later rows by the current bundle's regressor; without one it is fitted here.

    The regressor needs no model search, so none is run for it."""
    current = models.current_bundle(spark, bundle_root(spark, data_dir))
    regressor = models.load_bundle(spark, current).regressor if current else None
    feats, _ = feature_table(spark, data_dir)
    if regressor is None:
        feats = feats.checkpoint()
        regressor = models.fit_regressor(feats.where(F.col("split") == "train"))
    return models.predict_risk(regressor, feats.where(F.col("split") == "test")).select(
        "position", F.col("predicted_risk").cast("double"))


def top_features_job(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    imp = models.feature_importances(ensure_bundle(spark, data_dir).classifier)
    ranked = sorted(imp, key=lambda x: -x[1])[:k]
    rows = [(i + 1, name.replace("_", " ").lower(), float(v)) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def model_bundle_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bundle as a numbered version, load the current bundle back, and score the hold-out with the
    model in memory and the loaded one: the probabilities are the same."""
    original = ensure_bundle(spark, data_dir)
    root = work_path(spark, "bundle_roundtrip", fresh=True)
    saved = models.save_bundle(original, root, "v1")
    current = models.current_bundle(spark, root)
    loaded = models.load_bundle(spark, current)
    test = _test_rows(spark, data_dir).checkpoint()
    a = models.probability_of_one(original.classifier, test).select(
        "position", F.col("probability_1").alias("p_in_memory"))
    b = models.probability_of_one(loaded.classifier, test).select(
        "position", F.col("probability_1").alias("p_loaded"))
    return a.join(b, "position").select(
        "position", "p_in_memory", "p_loaded", (F.col("p_in_memory") == F.col("p_loaded")).alias("same"),
        F.lit(current.rstrip("/").split("/")[-1] == saved.rstrip("/").split("/")[-1])
        .alias("current_is_saved_version"))


def model_metrics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = models.current_bundle(spark, bundle_root(spark, data_dir))
    return metrics_report(spark, f"{current or bundle_root(spark, data_dir) + '/none'}/metrics")


# ---- scenario tables ---------------------------------------------------------------------------

def case_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = read_table(spark, data_dir, "crime_cases")
    return cases.select("case_id", "area", F.col("crime_type").alias("category"), F.col("created_at").alias("time"))


def request_features_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXAMPLE_AS_OF) -> DataFrame:
    stats = feat.FittedStatistics(train_part(spark, data_dir))
    out = risk.request_features(case_scenarios(spark, data_dir), stats, read_table(spark, data_dir, "area_centroids"),
                                as_of)
    return out.select("case_id", *feat.FEATURES)


def score_likelihood_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXAMPLE_AS_OF) -> DataFrame:
    bundle = ensure_bundle(spark, data_dir)
    stats = bundle_statistics(bundle)
    rows = risk.request_features(case_scenarios(spark, data_dir), stats, bundle.statistics["gazetteer"], as_of)
    scored = models.probability_of_one(bundle.classifier, rows)
    predicted = (F.col("probability_1") > 0.5).cast("int")
    return scored.select("case_id", predicted.alias("predicted"),
                         F.when(predicted == 1, F.lit("Crime Likely")).otherwise(F.lit("Crime Not Likely"))
                         .alias("likely_label"), F.round("probability_1", 4).alias("probability"))


def area_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = feat.FittedStatistics(train_part(spark, data_dir))
    areas = read_table(spark, data_dir, "crime_cases").select("area").distinct()
    return risk.area_profile(areas, stats)


def open_case_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.open_case_lookup(read_table(spark, data_dir, "crime_cases"))


def area_month_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected incidents per known area and calendar month at noon on a Wednesday, first category."""
    bundle = ensure_bundle(spark, data_dir)
    stats = bundle_statistics(bundle)
    enc = stats.encoders
    areas = enc.where(F.col("kind") == "area").select(F.col("value").alias("area"))
    first_cat = enc.where((F.col("kind") == "category") & (F.col("code") == 0)).select(
        F.col("value").alias("category"))
    span = clean_incidents(spark, data_dir).agg(
        (F.year(F.min("incident_ts")) * 12 + F.month(F.min("incident_ts")) - 1).alias("_lo"),
        (F.year(F.max("incident_ts")) * 12 + F.month(F.max("incident_ts")) - 1).alias("_hi"))
    # Each area row gets the month span (one broadcast row) and expands it into its own months.
    per_area = areas.crossJoin(F.broadcast(span)).crossJoin(F.broadcast(first_cat))
    grid = per_area.select("area", "category", F.explode(F.sequence("_lo", "_hi")).alias("_i")).select(
        "area", "category", F.floor(F.col("_i") / 12).cast("int").alias("year"),
        (F.col("_i") % 12 + 1).cast("int").alias("month"), F.lit(12).alias("hour"), F.lit(2).alias("day_of_week"))
    rows = risk.scenario_features(grid, stats, bundle.statistics["gazetteer"])
    scored = models.probability_of_one(bundle.classifier, rows)
    mean = stats.monthly_average.select("area", "monthly_average")
    out = scored.join(mean, "area", "left").withColumn(
        "monthly_average", F.coalesce("monthly_average", F.lit(risk.DEFAULT_MONTHLY_MEAN)))
    return out.select("area", "year", "month", F.col("probability_1").alias("probability"),
                      risk.expected_incidents(F.col("probability_1"), F.col("monthly_average"), 0.65, 0.7)
                      .alias("expected_incidents"))


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the monthly forecast can be relied on, measured on the months after the training rows."""
    stats = bundle_statistics(ensure_bundle(spark, data_dir))
    means = stats.encoders.where("kind = 'area'").select(F.col("value").alias("area")).join(
        stats.monthly_average, "area", "left").select(
        "area", F.coalesce("monthly_average", F.lit(risk.DEFAULT_MONTHLY_MEAN)).alias("monthly_mean"))
    return backtest.forecast_backtest(clean_incidents(spark, data_dir), train_part(spark, data_dir),
                                      area_month_forecast_job(spark, data_dir), means)


def model_search_budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and fitting time of every candidate of the full search, on every fold of all training rows."""
    feats, _ = feature_table(spark, data_dir)
    train = feats.where(F.col("split") == "train").withColumnRenamed("position", "rank").checkpoint()
    models.require_two_classes(train)
    grid = models.candidates(per_family=None)
    trials = search.search(train, grid)
    chosen = search.best(trials)
    rows = []
    for t in trials:
        setting = dict(grid[t.candidate].params)
        rows.append((t.candidate + 1, t.fold, grid[t.candidate].family, setting["trees"], setting["depth"],
                     setting.get("min_split"), setting.get("rate"), t.train_rows, t.validate_rows, t.f1, t.seconds,
                     t.candidate == chosen))
    return spark.createDataFrame(
        rows, "candidate int, fold int, family string, trees int, depth int, min_split int, rate double, "
              "train_rows bigint, validate_rows bigint, f1 double, fit_seconds double, selected boolean")


# ---- the map and messages ------------------------------------------------------------------------

def map_risk_outlook_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = OUTLOOK_FROM,
                         hours: int = 168) -> DataFrame:
    """How likely incidents are at every point of the hotspot map, hour by hour from ``as_of`` on."""
    bundle = ensure_bundle(spark, data_dir)
    cells = heatmap_cells_job(spark, data_dir).checkpoint()
    points = hotspots.area_points(hotspots.with_tiers(cells))
    hour = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    scenarios = points.select("area", "point_index", F.col("lat").alias("point_lat"), F.col("lng").alias("point_lng"),
                              F.col("top_category").alias("category"), hour.alias("_h")).withColumn(
        "time", F.lit(as_of).cast("timestamp") + F.make_interval(hours=F.col("_h")))
    rows = risk.request_features(scenarios, bundle_statistics(bundle), bundle.statistics["gazetteer"], as_of)
    scored = models.probability_of_one(bundle.classifier, rows.withColumn("lat", F.col("point_lat")).withColumn(
        "lng", F.col("point_lng")))
    return scored.select("area", "point_index", F.col("time").alias("hour_start"), "lat", "lng", "category",
                         F.col("probability_1").alias("probability"),
                         risk.probability_tier(F.col("probability_1")).alias("tier"))


def answer_messages_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXAMPLE_HOUR_AS_OF) -> DataFrame:
    """An answer to every chat message, in words and as fields."""
    bundle = ensure_bundle(spark, data_dir)
    return answers.answer_messages(read_table(spark, data_dir, "chat_messages"), bundle, bundle_statistics(bundle),
                                   read_table(spark, data_dir, "crime_cases"), alias_pairs(spark, data_dir), as_of)


def message_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers without the figures that only explain them."""
    return answer_messages_job(spark, data_dir).drop("probability_tier", "confidence", "trend_label", "case_title",
                                                     "investigator_name")
