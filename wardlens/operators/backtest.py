"""Check forecasts against what happened next: the likelihood model year by year, and the monthly forecast."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators import features, models

#: The one setting that serves all years: of the search grids, the boosted trees that take least time.
BACKTEST_MODEL = models.Candidate("gradient_boosting", (("trees", 100), ("depth", 6), ("rate", 0.1)))
BACKTEST_SCHEMA = ("test_year int, n_train bigint, n_test bigint, density_threshold double, train_share double, "
                   "test_share double, accuracy double, precision double, recall double, f1 double, roc_auc double")


def year_scores(clean: DataFrame, gazetteer: DataFrame, test_year: int,
                candidate: models.Candidate = BACKTEST_MODEL) -> tuple[Any, ...]:
    """Fit on every row before ``test_year``, all statistics included, and score that year's rows."""
    year = F.year("incident_ts")
    base = clean.where(year <= test_year).withColumn("split", F.when(year < test_year, "train").otherwise("test"))
    stats = features.FittedStatistics(features.train_rows(base))
    rows = features.training_features(features.density_label(base), gazetteer, stats).withColumn(
        "risk_target", F.lit(0.0)).checkpoint()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    size = {r.split: r for r in rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("share"), F.first("threshold").alias("threshold")).collect()}
    head = (test_year, size["train"].n, size["test"].n, size["train"].threshold, size["train"].share, size["test"].share)
    if size["train"].share in (0.0, 1.0):
        return *head, None, None, None, None, None
    scored = models.probability_of_one(models.fit_classifier(train, candidate), test).select(
        "label", F.col("probability_1").alias("score"), (F.col("probability_1") > 0.5).cast("int").alias("predicted"))
    scored = scored.checkpoint()
    report = models.classification_report(scored).where(F.col("class") == "Likely").first()
    return (*head, report.accuracy, report.precision, report.recall, report.f1, models.roc_auc(scored).first().roc_auc)


def yearly_backtest(clean: DataFrame, gazetteer: DataFrame, candidate: models.Candidate = BACKTEST_MODEL,
                    at_once: int = 3) -> DataFrame:
    """One row per year but the first: how a classifier fitted on all earlier years does on that year.

    ``clean`` is read once per year and should be stored. ``at_once`` years are fitted side by side."""
    years = sorted(r[0] for r in clean.select(F.year("incident_ts")).distinct().collect())
    with ThreadPoolExecutor(at_once) as pool:
        rows = list(pool.map(lambda y: year_scores(clean, gazetteer, y, candidate), years[1:]))
    return clean.sparkSession.createDataFrame(rows, BACKTEST_SCHEMA)


def forecast_backtest(clean: DataFrame, train: DataFrame, forecast: DataFrame, means: DataFrame) -> DataFrame:
    """How far the monthly forecast was off in the months after the training rows, beside two plain guesses.

    ``forecast`` has area, year, month and expected_incidents, ``means`` area and monthly_mean, the first guess. The
    second guess is the same month's count a year earlier. Per area: months, actual_total, forecast_total, forecast_mae,
    mean_mae and last_year_mae. Without whole months after the training rows there are no rows."""
    def number(date: Column | str) -> Column:
        return F.year(date) * 12 + F.month(date) - 1

    counts = clean.groupBy("area", number("incident_ts").alias("m")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    bounds = train.agg(number(F.max("incident_ts")).alias("after")).crossJoin(clean.agg(
        number(F.max("incident_ts")).alias("last")))
    tested = forecast.withColumn("m", F.col("year") * 12 + F.col("month") - 1).crossJoin(F.broadcast(bounds)).where(
        (F.col("m") > F.col("after")) & (F.col("m") <= F.col("last")))
    year_before = counts.select("area", (F.col("m") + 12).alias("m"), F.col("n").alias("n_before"))
    rows = tested.join(counts, ["area", "m"], "left").join(year_before, ["area", "m"], "left").join(means, "area").select(
        "area", F.coalesce("n", F.lit(0)).alias("actual"), F.coalesce("n_before", F.lit(0)).alias("n_before"),
        "expected_incidents", "monthly_mean")

    def off(guess: str) -> Column:
        return F.avg(F.abs(F.col(guess) - F.col("actual"))).cast("double")

    return rows.groupBy("area").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.sum("actual").alias("actual_total"),
        F.sum("expected_incidents").alias("forecast_total"), off("expected_incidents").alias("forecast_mae"),
        off("monthly_mean").alias("mean_mae"), off("n_before").alias("last_year_mae"))
