"""Hotspot cells, tiers and map points over combined incidents.

A cell is one area: its counts, commonest category and centroid. Tiers compare
each area's count with quantiles of all area counts; the quantiles are one
aggregate row broadcast back to the cells. Points are generated per cell with
``sequence``/``explode`` and moved by hash-based offsets, so every run gives
the same map without a sequential random generator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.combine import LIVE

DEFAULT_CENTROID = (34.0522, -118.2437)


def geocode_areas(areas: DataFrame, gazetteer: DataFrame, default=DEFAULT_CENTROID) -> DataFrame:
    """Attach the gazetteer centroid by exact name, else the default centroid.

    The gazetteer is a dimension of area names, broadcast to the (distinct) areas."""
    gaz = gazetteer.select("area", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"),
                           F.lit(True).alias("_hit"))
    return areas.join(F.broadcast(gaz), "area", "left").select(
        *[c for c in areas.columns],
        F.coalesce("_lat", F.lit(float(default[0]))).alias("lat"),
        F.coalesce("_lng", F.lit(float(default[1]))).alias("lng"),
        F.coalesce("_hit", F.lit(False)).alias("in_gazetteer"),
    )


def cell_counts(filtered: DataFrame) -> DataFrame:
    """Partial counts per (area, category): rows and live rows. Small, and summable across sources."""
    return filtered.groupBy("area", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("source") == F.lit(LIVE)).alias("live_n"))


def cells_from_counts(counts: DataFrame, gazetteer: DataFrame, precision: int = 3) -> DataFrame:
    """Cells from (area, category, n, live_n) rows, which may repeat a key (they are summed)."""
    counts = counts.groupBy("area", "category").agg(F.sum("n").alias("n"), F.sum("live_n").alias("live_n"))
    per_area = counts.groupBy("area").agg(
        F.sum("n").cast("long").alias("incident_count"), F.sum("live_n").cast("long").alias("live_count"),
        F.min_by(F.col("category"), F.when(F.col("category").isNotNull(),
                                           F.struct((-F.col("n")).alias("k"), F.col("category").alias("c"))))
        .alias("top_category"))
    located = geocode_areas(per_area.where(F.col("incident_count") > 0), gazetteer)
    return located.select(
        "area", "incident_count", "live_count", "top_category",
        F.round("lat", precision).alias("lat"), F.round("lng", precision).alias("lng"))


def heatmap_cells(filtered: DataFrame, gazetteer: DataFrame, precision: int = 3) -> DataFrame:
    """Per exact area: incident and live counts, commonest category and rounded centroid."""
    return cells_from_counts(cell_counts(filtered), gazetteer, precision)


def tier_quantiles(cells: DataFrame) -> DataFrame:
    return cells.agg(
        F.percentile(F.col("incident_count").cast("double"), F.lit(0.33)).alias("p33"),
        F.percentile(F.col("incident_count").cast("double"), F.lit(0.66)).alias("p66"),
        F.max("incident_count").alias("_max"))


def with_tiers(cells: DataFrame) -> DataFrame:
    """Cells with p33, p66, intensity (count / max, 3 decimals) and tier."""
    q = tier_quantiles(cells)
    return cells.crossJoin(F.broadcast(q)).withColumn(
        "intensity", F.round(F.col("incident_count") / F.col("_max"), 3)
    ).withColumn(
        "tier", F.when(F.col("incident_count") >= F.col("p66"), F.lit("high"))
                 .when(F.col("incident_count") >= F.col("p33"), F.lit("medium")).otherwise(F.lit("low"))
    ).drop("_max")


def heatmap_tiers(cells: DataFrame) -> DataFrame:
    return with_tiers(cells).select("area", "incident_count", "p33", "p66", "intensity", "tier")


def _offset(area: F.Column, idx: F.Column, axis: str, spread: float, seed: int) -> F.Column:
    """Deterministic offset in [-spread, spread] from a hash of (seed, area, point, axis)."""
    h = F.xxhash64(F.lit(seed), area, idx, F.lit(axis))
    unit = F.pmod(h, F.lit(1_000_003)).cast("double") / F.lit(1_000_002.0)
    return (unit * 2.0 - 1.0) * F.lit(spread)


def area_points(tiered: DataFrame, spread: float = 0.012, per_points: int = 5000, max_per_area: int = 3,
                seed: int = 42) -> DataFrame:
    """Map points: k = min(3, count // 5000 + 1) per cell, each moved a little from the centroid."""
    k = F.least(F.lit(max_per_area), F.floor(F.col("incident_count") / per_points).cast("int") + 1)
    pts = tiered.withColumn("point_index", F.explode(F.sequence(F.lit(1), k)))
    return pts.select(
        "area", F.col("point_index").cast("int").alias("point_index"),
        F.round(F.col("lat") + _offset(F.col("area"), F.col("point_index"), "lat", spread, seed), 5).alias("lat"),
        F.round(F.col("lng") + _offset(F.col("area"), F.col("point_index"), "lng", spread, seed), 5).alias("lng"),
        "intensity", "tier", "incident_count", "live_count", "top_category")


def heatmap_points(tiered: DataFrame, max_points: int = 12000) -> DataFrame:
    return thin_points(area_points(tiered), max_points)


def thin_points(points: DataFrame, max_points: int) -> DataFrame:
    """Above ``max_points``, keep every (n // max_points)-th point by (area, point_index), then cut.

    Points number at most three per area, so the ordering window runs over a
    table already reduced to areas, never over incident rows."""
    n = points.agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("area", "point_index")
    ranked = points.crossJoin(F.broadcast(n)).withColumn("_rn", F.row_number().over(w) - 1)
    step = F.greatest(F.floor(F.col("_n") / F.lit(max_points)), F.lit(1))
    keep = (F.col("_n") <= F.lit(max_points)) | (
        (F.pmod(F.col("_rn"), step) == 0) & (F.col("_rn") < step * F.lit(max_points)))
    return ranked.where(keep).drop("_rn", "_n")
