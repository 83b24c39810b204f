"""Per-area statistics: totals, monthly counts, commonest category, monthly means, slot density.

All are exact group-bys with map-side partial aggregation, so a hot area only
costs one partial row per task. Ties between categories are broken by code
point with ``min_by`` over a (−count, value) key instead of a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def area_totals(df: DataFrame) -> DataFrame:
    """Rows per exact area string."""
    return df.groupBy("area").agg(F.count(F.lit(1)).alias("incident_count"))


def area_monthly_counts(clean: DataFrame) -> DataFrame:
    """Rows per area, filed year and month of the date; rows with a null year are left out."""
    return (clean.where(F.col("year").isNotNull())
            .groupBy("area", "year", "month").agg(F.count(F.lit(1)).alias("incident_count")))


def top_value(df: DataFrame, key: str, value: str, out_value: str, out_count: str) -> DataFrame:
    """Per ``key``, the most frequent non-null ``value`` and its count; ties go to the smallest value."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(
        F.min_by(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")),
                 F.struct((-F.col("_n")).alias("k"), F.col(value).alias("v"))).alias("_top")
    ).select(key, F.col("_top.v").alias(out_value), F.col("_top.n").alias(out_count))


def area_top_category(clean: DataFrame) -> DataFrame:
    return top_value(clean, "area", "category", "top_category", "category_count")


def area_monthly_average(monthly: DataFrame) -> DataFrame:
    """Mean monthly count per area over observed months only."""
    return monthly.groupBy("area").agg(
        F.count(F.lit(1)).alias("months_observed"),
        F.avg("incident_count").cast("double").alias("monthly_average"))


SLOT = ("area", "month", "hour", "day_of_week")


def slot_counts(train: DataFrame) -> DataFrame:
    """Rows and rows with a case id per (area, month, hour, weekday) slot, pooling years."""
    return train.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("slot_rows"), F.count("case_id").alias("slot_ids"))


def density_threshold(slots: DataFrame, quantile: float = 0.6) -> DataFrame:
    """One row: the ``quantile`` of the slot id-count over training rows (each slot weighted by its rows)."""
    return slots.agg(F.percentile(F.col("slot_ids"), F.lit(quantile), F.col("slot_rows")).alias("threshold"))


def slot_density(train: DataFrame, quantile: float = 0.6) -> DataFrame:
    slots = slot_counts(train)
    thr = density_threshold(slots, quantile)
    # The threshold is a single aggregate row; it joins as a broadcast.
    return slots.crossJoin(F.broadcast(thr))
