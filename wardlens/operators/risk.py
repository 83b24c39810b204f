"""Risk figures over scored scenario tables.

Every function takes the model probability as a column, so the same plan
serves real model scores and any other probability source. Area statistics
(historical totals, commonest category, monthly means, recent direction) come
from the training part and are joined by exact area name with defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.severity import severity
from wardlens.functions.time import clamp_hour, weekday_monday0
from wardlens.operators.features import FittedStatistics, apply_codes, recency_expr
from wardlens.operators.hotspots import geocode_areas

VOLUME_SCALE = 70000.0
DEFAULT_MONTHLY_MEAN = 50.0
SAFEST_HOURS = (6, 10, 14, 18, 22, 23)


def probability_tier(p: Column) -> Column:
    return (F.when(p >= 0.65, F.lit("High Risk")).when(p >= 0.35, F.lit("Medium Risk"))
            .otherwise(F.lit("Low Risk")))


def safety_score(p: Column, total: Column) -> Column:
    """0.65 x 100 (1 - p) + 0.35 x 100 (1 - min(1, total / 70000)), clamped to 0..100 and truncated."""
    raw = F.lit(0.65) * (1.0 - p) * 100.0 + F.lit(0.35) * (1.0 - F.least(F.lit(1.0), total / VOLUME_SCALE)) * 100.0
    return F.floor(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))).cast("int")


def expected_incidents(p: Column, monthly_mean: Column, base: float = 0.55, slope: float = 0.9) -> Column:
    """max(1, round half to even of monthly_mean x (base + slope p))."""
    return F.greatest(F.lit(1), F.bround(monthly_mean * (F.lit(base) + F.lit(slope) * p), 0).cast("long"))


def hour_factor(hour: Column) -> Column:
    return (F.when((hour >= 22) | (hour <= 4), F.lit(1.15)).when((hour >= 18) & (hour <= 21), F.lit(1.05))
            .when((hour >= 6) & (hour <= 10), F.lit(0.85)).otherwise(F.lit(1.0)))


def volume(total: Column) -> Column:
    return F.when(total == 0, F.lit(0.3)).otherwise(F.least(F.lit(1.0), total / VOLUME_SCALE))


def risk_score(p: Column, sev: Column, hour: Column, total: Column, reg: Column | None) -> Column:
    """round(0.55 reg + 0.45 h), or round(h) without a regressor, clamped to 0..100 (half to even)."""
    h = 50.0 * p + 22.0 * sev + 12.0 * (hour_factor(hour) - 1.0) + 10.0 * volume(total)
    blended = h if reg is None else F.lit(0.55) * F.least(F.greatest(reg, F.lit(0.0)), F.lit(100.0)) + 0.45 * h
    return F.least(F.greatest(F.bround(blended, 0), F.lit(0.0)), F.lit(100.0)).cast("int")


def risk_level(score: Column) -> Column:
    return F.when(score >= 65, F.lit("High")).when(score >= 35, F.lit("Medium")).otherwise(F.lit("Low"))


def confidence(p: Column) -> Column:
    return F.round(F.greatest(p, 1.0 - p) * 100.0, 1)


def explanation_reasons(hour: Column, sev: Column, total: Column, trend_label: Column) -> Column:
    codes = [
        (F.when((hour >= 22) | (hour <= 4), F.lit("late_hours")).when((hour >= 6) & (hour <= 10),
                                                                       F.lit("morning_hours"))),
        (F.when(sev >= 0.75, F.lit("high_severity")).when(sev <= 0.45, F.lit("low_severity"))),
        (F.when(total > 55000, F.lit("high_volume")).when((total > 0) & (total < 40000), F.lit("moderate_volume"))),
        (F.when(trend_label == "Increasing", F.lit("rising_trend")).when(trend_label == "Decreasing",
                                                                          F.lit("falling_trend"))),
    ]
    return F.filter(F.array(*codes), lambda x: x.isNotNull())


_SENTENCES = {
    "late_hours": "Late-night hours carry more reported incidents.",
    "morning_hours": "Morning hours are usually calmer.",
    "high_severity": "This is a serious category of incident.",
    "low_severity": "This category is usually less severe.",
    "high_volume": "The area has a high volume of past incidents.",
    "moderate_volume": "The area has a moderate volume of past incidents.",
    "rising_trend": "Incidents in the area have been rising recently.",
    "falling_trend": "Incidents in the area have been falling recently.",
}


def explanation_text(area: Column, level: Column, score: Column, reasons: Column, p: Column, reg: Column,
                     drivers: Column | None = None) -> Column:
    """Plain sentences: area, level and score, one sentence per reason, the probability and the estimate."""
    reason_text = F.array_join(F.transform(reasons, lambda r: F.coalesce(
        *[F.when(r == F.lit(k), F.lit(v)) for k, v in _SENTENCES.items()])), " ")
    parts = [
        F.format_string("Risk in %s is %s (%d/100).", F.coalesce(area, F.lit("the area")), level, score),
        reason_text,
        F.format_string("The model puts the chance of an incident at %.1f%%.", p * 100.0),
        F.when(reg.isNotNull(), F.format_string("The risk model estimates %.1f out of 100.", reg)),
    ]
    if drivers is not None:
        parts.append(F.when(F.size(drivers) > 0, F.concat(F.lit("Main drivers: "), F.array_join(drivers, " and "),
                                                          F.lit("."))))
    return F.concat_ws(" ", *parts)


# ---- area look-ups ----------------------------------------------------------------------------

def area_profile(areas: DataFrame, stats: FittedStatistics) -> DataFrame:
    """Per area: training total (0), commonest category (null) and monthly mean (50) when unknown."""
    return (areas.join(stats.area_totals, "area", "left")
            .join(stats.top_category.select("area", "top_category"), "area", "left")
            .join(stats.monthly_average.select("area", "monthly_average"), "area", "left")
            .select("area", F.coalesce("historical_total", F.lit(0)).cast("long").alias("historical_total"),
                    "top_category",
                    F.coalesce("monthly_average", F.lit(DEFAULT_MONTHLY_MEAN)).alias("monthly_average")))


def open_case_lookup(cases: DataFrame) -> DataFrame:
    """Per area of the case table: the open case with the smallest id, or nulls."""
    areas = cases.select("area").distinct()
    open_cases = cases.where(F.col("status") == F.lit("Open")).groupBy("area").agg(
        F.min_by(F.struct("case_id", "case_title", "investigator_name"), F.col("case_id")).alias("_c"))
    return areas.join(open_cases, "area", "left").select(
        "area", F.col("_c.case_id").alias("case_id"), F.col("_c.case_title").alias("case_title"),
        F.col("_c.investigator_name").alias("investigator_name"))


# ---- scenario features ------------------------------------------------------------------------

def request_features(scenarios: DataFrame, stats: FittedStatistics, gazetteer: DataFrame, as_of) -> DataFrame:
    """The eleven model features of scenario rows (area, category, time); a null time is ``as_of``.

    Codes, centroids, severity, recency and the area's latest trend come from
    the training statistics; nothing is read from the clock."""
    t = F.coalesce(F.col("time"), F.lit(as_of).cast("timestamp"))
    df = scenarios.select("*", clamp_hour(F.hour(t)).alias("hour"), F.year(t).cast("int").alias("year"),
                          F.month(t).cast("int").alias("month"), weekday_monday0(t).alias("day_of_week"))
    return scenario_features(df, stats, gazetteer)


def scenario_features(df: DataFrame, stats: FittedStatistics, gazetteer: DataFrame) -> DataFrame:
    """Features for rows that already carry area, category, hour, year, month and day_of_week."""
    df = apply_codes(df, stats.encoders, "category", "category", "category_code")
    df = apply_codes(df, stats.encoders, "area", "area", "area_code")
    located = geocode_areas(df.select("area").distinct(), gazetteer).select("area", "lat", "lng")
    df = df.join(located, "area", "left")
    df = df.crossJoin(F.broadcast(stats.reference_year)).withColumn(
        "recency", recency_expr(F.col("year"), F.col("reference_year"))).drop("reference_year")
    trend = stats.latest_trend.select("area", F.col("trend_score").alias("trend"),
                                      F.col("trend_label").alias("trend_label"))
    df = df.join(trend, "area", "left").withColumn("trend", F.coalesce("trend", F.lit(0.0))) \
        .withColumn("trend_label", F.coalesce("trend_label", F.lit("Stable")))
    return df.withColumn("severity", severity("category"))


def safest_hour(candidates_scored: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the candidate hour with the lowest probability (earliest on ties); 12 and 1 when none is below 1."""
    best = candidates_scored.groupBy(key).agg(F.min(F.struct(F.col("probability"), F.col("hour"))).alias("_b"))
    below = F.col("_b.probability") < 1.0
    return best.select(key, F.when(below, F.col("_b.hour")).otherwise(F.lit(12)).cast("int").alias("safest_hour"),
                       F.when(below, F.col("_b.probability")).otherwise(F.lit(1.0)).alias("probability"))


def candidate_hours(df: DataFrame, hours=SAFEST_HOURS) -> DataFrame:
    return df.withColumn("hour", F.explode(F.array(*[F.lit(h) for h in hours])))
