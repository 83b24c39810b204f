"""Labels and model features, every statistic fitted on training rows only.

Fitted statistics are small DataFrames (codes per value, counts per slot or
area, a reference year, monthly history) that are joined back to the rows, so
applying them to test rows or to new scenarios never refits anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.severity import severity
from wardlens.operators import aggregates as agg
from wardlens.operators.hotspots import geocode_areas

FEATURES = ("category_code", "area_code", "lat", "lng", "year", "hour", "day_of_week", "month",
            "severity", "recency", "trend")
UNSEEN_AREA_FREQUENCY = 0.3
RECENCY_DECAY = 0.35
#: A fitted statistic of up to so many rows is sent to every task; a larger one is joined by shuffling.
BROADCAST_ROWS = 300_000


def settled_statistic(statistic: DataFrame) -> DataFrame:
    """``statistic`` computed once, so that its size is known: joining a small one leaves the incidents where they are."""
    statistic = statistic.checkpoint()
    return F.broadcast(statistic) if statistic.count() <= BROADCAST_ROWS else statistic


def train_rows(base: DataFrame) -> DataFrame:
    return base.where(F.col("split") == F.lit("train"))


# ---- encoders -------------------------------------------------------------------------------

def encode_categories(train: DataFrame) -> DataFrame:
    """(kind, value, code): distinct areas and categories of the training rows, coded by sorted position."""
    def codes(col: str, kind: str) -> DataFrame:
        values = train.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
        w = Window.partitionBy(F.lit(kind)).orderBy("value")
        return values.select(F.lit(kind).alias("kind"), "value", (F.row_number().over(w) - 1).cast("int").alias("code"))
    return codes("area", "area").unionByName(codes("category", "category"))


def apply_codes(df: DataFrame, encoders: DataFrame, kind: str, col: str, out: str) -> DataFrame:
    """Code of an identical fitted value, 0 for any value not fitted."""
    codes = encoders.where(F.col("kind") == F.lit(kind)).select(F.col("value").alias("_v"), F.col("code").alias("_c"))
    return df.join(F.broadcast(codes), df[col] == F.col("_v"), "left").withColumn(
        out, F.coalesce(F.col("_c"), F.lit(0)).cast("int")).drop("_v", "_c")


# ---- density label --------------------------------------------------------------------------

def density_label(base: DataFrame, quantile: float = 0.6) -> DataFrame:
    """Every row's slot density from training rows (0 for unseen slots) and label density >= threshold."""
    train = train_rows(base)
    slots = settled_statistic(agg.slot_counts(train))
    thr = agg.density_threshold(slots, quantile)
    dens = slots.select(*agg.SLOT, F.col("slot_rows").alias("density"))
    return (base.join(dens, list(agg.SLOT), "left").crossJoin(F.broadcast(thr))
            .withColumn("density", F.coalesce(F.col("density"), F.lit(0)).cast("long"))
            .withColumn("label", (F.col("density") >= F.col("threshold")).cast("int")))


# ---- area frequency and recency -------------------------------------------------------------

def fit_area_frequency(train: DataFrame) -> DataFrame:
    counts = train.groupBy("area").agg(F.count(F.lit(1)).alias("train_count"))
    top = counts.agg(F.max("train_count").alias("_max"))
    return counts.crossJoin(F.broadcast(top)).select(
        "area", "train_count", (F.col("train_count") / F.col("_max")).alias("frequency"))


def area_frequency(all_areas: DataFrame, fitted: DataFrame) -> DataFrame:
    return all_areas.join(fitted, "area", "left").select(
        "area", F.coalesce("train_count", F.lit(0)).cast("long").alias("train_count"),
        F.coalesce("frequency", F.lit(UNSEEN_AREA_FREQUENCY)).alias("frequency"))


def reference_year(train: DataFrame) -> DataFrame:
    return train.agg(F.max("year").cast("int").alias("reference_year"))


def recency_expr(year: F.Column, ref: F.Column) -> F.Column:
    w = F.exp(F.lit(-RECENCY_DECAY) * F.greatest(F.lit(0), ref - year))
    return F.when(year.isNull(), F.lit(1.0)).otherwise(w)


def recency_weight(years: DataFrame, ref: DataFrame) -> DataFrame:
    return years.crossJoin(F.broadcast(ref)).select(
        "year", "reference_year", recency_expr(F.col("year"), F.col("reference_year")).alias("weight"))


# ---- trends -----------------------------------------------------------------------------------

def _month_index(year: F.Column, month: F.Column) -> F.Column:
    return year.cast("long") * 12 + month.cast("long") - 1


def _clip(x: F.Column) -> F.Column:
    return F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0))


def latest_three(history: DataFrame) -> DataFrame:
    """Per area, the counts of its latest three observed months, oldest first, padded with 0 at the end."""
    w = Window.partitionBy("area").orderBy(F.desc("_idx"))
    ranked = history.select("area", _month_index(F.col("year"), F.col("month")).alias("_idx"),
                            F.col("incident_count").alias("n")).withColumn("_rk", F.row_number().over(w))
    last = ranked.where(F.col("_rk") <= 3)
    per_area = last.groupBy("area").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.sort_array(F.collect_list(F.struct("_idx", "n"))).alias("_m"))
    return per_area.select(
        "area", F.col("months_used").cast("int").alias("months_used"),
        F.get(F.col("_m"), 0)["n"].alias("f1"),
        F.coalesce(F.get(F.col("_m"), 1)["n"], F.lit(0)).alias("f2"),
        F.coalesce(F.get(F.col("_m"), 2)["n"], F.lit(0)).alias("f3"),
        F.element_at(F.col("_m"), -1)["n"].alias("last_n"))


def trend_score(keys: DataFrame, history: DataFrame) -> DataFrame:
    """Trend per (area, year, month) key from history counts 1, 2 and 3 calendar months earlier.

    When those are all 0, the area's latest three observed months (oldest first,
    zero-padded) are used instead, as the portal does."""
    h = history.select("area", _month_index(F.col("year"), F.col("month")).alias("_idx"),
                       F.col("incident_count").alias("_n"))
    k = keys.select("area", "year", "month", _month_index(F.col("year"), F.col("month")).alias("_key_idx"))
    for lag in (1, 2, 3):
        hl = h.select(F.col("area").alias("_a"), (F.col("_idx") + lag).alias("_j"), F.col("_n").alias(f"c{lag}"))
        k = k.join(hl, (k["area"] == hl["_a"]) & (k["_key_idx"] == hl["_j"]), "left").drop("_a", "_j")
    fb = latest_three(history).select(F.col("area").alias("_fa"), "f1", "f2", "f3")
    k = k.join(fb, k["area"] == fb["_fa"], "left")
    c1, c2, c3 = (F.coalesce(F.col(f"c{i}"), F.lit(0)) for i in (1, 2, 3))
    empty = (c1 + c2 + c3) == 0
    a = F.when(empty, F.coalesce(F.col("f1"), F.lit(0))).otherwise(c1)
    b = F.when(empty, F.coalesce(F.col("f2"), F.lit(0))).otherwise(c2)
    c = F.when(empty, F.coalesce(F.col("f3"), F.lit(0))).otherwise(c3)
    total = a + b + c
    trend = F.when(total == 0, F.lit(0.0)).otherwise(_clip((a - c) / (total / 3.0)))
    return k.select("area", "year", "month", trend.cast("double").alias("trend"))


TREND_BAND = 0.08


def latest_trend(history: DataFrame) -> DataFrame:
    """Per area: direction over its last up to three observed months."""
    last = latest_three(history)
    first = F.col("f1")
    last_n = F.col("last_n")
    mean = F.when(F.col("months_used") == 3, (F.col("f1") + F.col("f2") + F.col("f3")) / 3.0) \
        .otherwise((F.col("f1") + F.col("f2")) / 2.0)
    raw = F.when(F.col("months_used") < 2, F.lit(0.0)).otherwise((last_n - first) / mean)
    label = (F.when(F.col("months_used") < 2, F.lit("Stable"))
             .when(raw > TREND_BAND, F.lit("Increasing")).when(raw < -TREND_BAND, F.lit("Decreasing"))
             .otherwise(F.lit("Stable")))
    return last.select("area", "months_used", _clip(raw).cast("double").alias("trend_score"),
                       label.alias("trend_label"))


# ---- fitted statistics and features -----------------------------------------------------------

class FittedStatistics:
    """Statistics fitted on training rows: encoders, slot densities and threshold,
    area frequencies, reference year and monthly history."""

    def __init__(self, train: DataFrame, quantile: float = 0.6):
        self.encoders = encode_categories(train)
        self.slots = agg.slot_counts(train)
        self.threshold = agg.density_threshold(self.slots, quantile)
        self.area_frequency = fit_area_frequency(train)
        self.reference_year = reference_year(train)
        self.monthly = agg.area_monthly_counts(train)
        self.area_totals = train.groupBy("area").agg(F.count(F.lit(1)).alias("historical_total"))
        self.top_category = agg.area_top_category(train)
        self.monthly_average = agg.area_monthly_average(self.monthly)
        self.latest_trend = latest_trend(self.monthly)


def stats_areas(base: DataFrame) -> DataFrame:
    return base.select("area").distinct()


def training_features(base: DataFrame, gazetteer: DataFrame, stats: FittedStatistics | None = None) -> DataFrame:
    """Position, split and the eleven features of every row; statistics come from training rows."""
    stats = stats or FittedStatistics(train_rows(base))
    df = apply_codes(base, stats.encoders, "category", "category", "category_code")
    df = apply_codes(df, stats.encoders, "area", "area", "area_code")
    located = settled_statistic(geocode_areas(stats_areas(base), gazetteer).select("area", "lat", "lng"))
    df = df.join(located, "area", "left")
    df = df.crossJoin(F.broadcast(stats.reference_year)).withColumn(
        "recency", recency_expr(F.col("year"), F.col("reference_year")))
    keys = base.where(F.col("year").isNotNull()).select("area", "year", "month").distinct()
    trends = settled_statistic(trend_score(keys, settled_statistic(stats.monthly)))
    df = df.join(trends, ["area", "year", "month"], "left").withColumn(
        "trend", F.when(F.col("year").isNull(), F.lit(0.0)).otherwise(F.coalesce("trend", F.lit(0.0))))
    df = df.withColumn("severity", severity("category"))
    return df


def risk_target(label: F.Column, sev: F.Column, rec: F.Column, trend: F.Column) -> F.Column:
    """50 label + 30 severity + 15 recency + 2.5 (trend + 1), clipped to 0..100 and rounded half to even."""
    raw = F.lit(50.0) * label + F.lit(30.0) * sev + F.lit(15.0) * rec + F.lit(2.5) * (trend + F.lit(1.0))
    return F.bround(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 0).cast("int")
