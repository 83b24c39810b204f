"""Watch the data itself: sudden rises in incidents, and live cases that no longer look like the training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.time import weekday_monday0

MONTHS_BEFORE = 12
DRIFT_FIELDS = ("area", "category", "hour", "day_of_week")


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def incident_spikes(clean: DataFrame, min_count: int = 5) -> DataFrame:
    """Months in which an area had ``min_count`` or more incidents of a category, and more than the mean plus three
    standard deviations of the twelve months before.

    Months without incidents count as 0. The first twelve months of the data are not judged. The comparison runs on
    whole numbers, so a month that exactly meets the bound is never a spike."""
    monthly = clean.groupBy("area", "category", _month_number(F.col("incident_ts")).alias("m")).agg(
        F.count(F.lit(1)).alias("incident_count"))
    # One small row per area, category and month; the history of a pair is a few hundred rows at most.
    before = Window.partitionBy("area", "category").orderBy("m").rangeBetween(-MONTHS_BEFORE, -1)
    n = F.col("incident_count").cast("decimal(19,0)")
    counted = monthly.select("*", F.coalesce(F.sum(n).over(before), F.lit(0)).cast("decimal(19,0)").alias("s"),
                             F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(35,0)").alias("q"))
    first = monthly.agg((F.min("m") + MONTHS_BEFORE).alias("judged_from"))
    spread = (MONTHS_BEFORE * F.col("q") - F.col("s") * F.col("s")).cast("decimal(37,0)")
    above = (MONTHS_BEFORE * n - F.col("s")).cast("decimal(18,0)")
    month = F.make_date((F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))
    return counted.crossJoin(F.broadcast(first)).where(
        (F.col("m") >= F.col("judged_from")) & (F.col("incident_count") >= min_count) & (above > 0)
        & (above * above > 9 * spread)).select(
        "area", "category", month.alias("month"), "incident_count",
        (F.col("s").cast("double") / MONTHS_BEFORE).alias("mean_before"),
        (F.sqrt(spread.cast("double")) / MONTHS_BEFORE).alias("sd_before"))


def _values(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows per field and value, with one pass over ``rows``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in DRIFT_FIELDS])
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "field", "value").agg(F.count(F.lit(1)).alias("n"))


def model_input_drift(train: DataFrame, cases: DataFrame) -> DataFrame:
    """How far each month's live cases lie from the training rows, by field: (live_month, field, case_count, distance,
    unseen_share).

    ``distance`` is half the sum of the differences between a value's shares on both sides; ``unseen_share`` is the
    share of cases whose value no training row has. Without training rows both are 1."""
    live = cases.where(F.col("created_at").isNotNull()).select(
        F.trunc("created_at", "month").alias("live_month"), "area", F.col("crime_type").alias("category"),
        F.hour("created_at").alias("hour"), weekday_monday0("created_at").alias("day_of_week"))
    known = _values(train).withColumnsRenamed({"field": "_field", "value": "_value", "n": "known"})
    size = train.agg(F.count(F.lit(1)).alias("train_rows"))
    of_month = live.groupBy("live_month").agg(F.count(F.lit(1)).alias("case_count"))
    joined = _values(live, "live_month").join(
        known, (F.col("field") == F.col("_field")) & F.col("value").eqNullSafe(F.col("_value")), "left").join(
        of_month, "live_month").crossJoin(F.broadcast(size))
    here = F.col("n") / F.col("case_count")
    there = F.coalesce(F.col("known"), F.lit(0)) / F.greatest("train_rows", F.lit(1))
    # Values that the month lacks differ by their whole share, which is what the month's values leave of 1.
    sums = joined.groupBy("live_month", "field", "case_count", "train_rows").agg(
        F.sum(F.abs(here - there) - there).alias("more"),
        (F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)) / F.first("case_count")).alias("unseen"))
    nothing = F.col("train_rows") == 0
    unseen = F.when(nothing, F.lit(1.0)).otherwise(F.col("unseen"))
    distance = F.when(nothing, F.lit(1.0)).otherwise(F.least(F.lit(1.0), (F.col("more") + 1) / 2))
    return sums.select("live_month", "field", "case_count", F.greatest(distance, unseen).alias("distance"),
                       unseen.alias("unseen_share"))
