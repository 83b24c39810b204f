"""Dashboard figures over filtered combined incidents.

Each figure is its own small plan (KPIs, monthly trend, top areas, category
distribution, hotspot share, facets). ``dashboard_summary`` computes all of
them from one scan with a single grouping-sets aggregation, so the filtered
incidents are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.combine import LIVE

HIGH_RISK_INDEX, MEDIUM_RISK_INDEX = 65, 35


def risk_label(index: F.Column) -> F.Column:
    return (F.when(index >= HIGH_RISK_INDEX, F.lit("High Risk"))
            .when(index >= MEDIUM_RISK_INDEX, F.lit("Medium Risk")).otherwise(F.lit("Low Risk")))


def _kpis_from_area_counts(per_area: DataFrame) -> DataFrame:
    """KPIs from (area, n, live) rows; one row even when there are no areas."""
    stats = per_area.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_incidents"),
        F.coalesce(F.sum("live"), F.lit(0)).cast("long").alias("live_incidents"),
        F.percentile(F.col("n").cast("double"), F.lit(0.75)).alias("_q75"),
        F.avg("n").alias("_mean"), F.max("n").alias("_max"))
    high = per_area.crossJoin(F.broadcast(stats.select("_q75"))).agg(
        F.count_if(F.col("n") >= F.col("_q75")).cast("long").alias("high_risk_areas"))
    index = F.coalesce(F.floor(F.least(F.lit(100.0), F.col("_mean") / F.col("_max") * 100.0)), F.lit(0)).cast("int")
    return stats.crossJoin(high).select(
        "total_incidents", "live_incidents", "high_risk_areas",
        index.alias("risk_index"), risk_label(index).alias("risk_label"))


def area_counts_with_live(filtered: DataFrame) -> DataFrame:
    return filtered.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("source") == F.lit(LIVE)).alias("live"))


def dashboard_kpis(filtered: DataFrame) -> DataFrame:
    """Total and live incidents, areas at or above the 0.75 quantile of area counts, risk index and label."""
    return _kpis_from_area_counts(area_counts_with_live(filtered))


def _ranked(counts: DataFrame, key: str, k: int, count_col: str = "incident_count") -> DataFrame:
    """Top ``k`` rows by count desc then key asc, with rank 1..k (ranking runs on at most k rows)."""
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(key))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_areas(filtered: DataFrame, k: int = 10) -> DataFrame:
    counts = filtered.groupBy("area").agg(F.count(F.lit(1)).alias("incident_count"))
    return _ranked(counts, "area", k).select("rank", "area", "incident_count")


def category_distribution(filtered: DataFrame, k: int = 12) -> DataFrame:
    counts = (filtered.where(F.col("category").isNotNull())
              .groupBy("category").agg(F.count(F.lit(1)).alias("incident_count")))
    return _ranked(counts, "category", k).select("rank", "category", "incident_count")


def monthly_trend(filtered: DataFrame, months: int = 24) -> DataFrame:
    """Counts per 'yyyy-MM' for the latest ``months`` months with rows, oldest first."""
    counts = (filtered.where(F.col("incident_ts").isNotNull())
              .groupBy(F.date_format("incident_ts", "yyyy-MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    return counts.orderBy(F.desc("month")).limit(months).orderBy("month")


def hotspot_share(filtered: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest areas with their share of all filtered rows, in percent to one decimal."""
    total = filtered.agg(F.count(F.lit(1)).alias("_total"))
    top = top_areas(filtered, k)
    return top.crossJoin(F.broadcast(total)).select(
        "rank", "area", "incident_count",
        F.round(F.col("incident_count") * 100.0 / F.col("_total"), 1).alias("share_pct"))


def filter_facets(combined: DataFrame, filtered: DataFrame, max_categories: int = 80) -> DataFrame:
    """(facet, value, position): all areas of the unfiltered rows and the first categories of the
    filtered rows, both empty when no row passes the filters."""
    any_row = filtered.agg((F.count(F.lit(1)) > 0).alias("_any"))
    areas = combined.select(F.col("area").alias("value")).distinct()
    cats = (filtered.where(F.col("category").isNotNull()).select(F.col("category").alias("value"))
            .distinct().orderBy("value").limit(max_categories))
    w = Window.orderBy("value")
    area_rows = areas.withColumn("position", F.row_number().over(w).cast("int")).select(
        F.lit("area").alias("facet"), "value", "position")
    cat_rows = cats.withColumn("position", F.row_number().over(w).cast("int")).select(
        F.lit("category").alias("facet"), "value", "position")
    return area_rows.unionByName(cat_rows).crossJoin(F.broadcast(any_row)).where("_any").drop("_any")


def dashboard_summary(filtered: DataFrame, metrics: DataFrame | None = None,
                      months: int = 24, top_k: int = 10, categories_k: int = 12) -> DataFrame:
    """Long-form (section, label, rank, value) rows of the whole dashboard from one aggregation.

    One grouping-sets pass counts rows per area, per month and per category;
    every section is then read off that small result."""
    base = filtered.select(
        "area", "category", "source",
        F.date_format("incident_ts", "yyyy-MM").alias("ym"),
    )
    grouped = base.groupingSets(
        [["area"], ["ym"], ["category"]], "area", "ym", "category"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("source") == F.lit(LIVE)).alias("live"),
        F.grouping_id().alias("gid"),
    )
    # The grouped result is one row per area, month and category. Fixing it once keeps every section
    # reading it rather than letting each section's filter reach back into its own scan of the incidents.
    grouped = grouped.checkpoint()
    # grouping_id bits (area, ym, category): area set -> 0b011, ym set -> 0b101, category set -> 0b110.
    by_area = grouped.where(F.col("gid") == 3).select("area", "n", "live")
    by_month = grouped.where((F.col("gid") == 5) & F.col("ym").isNotNull()).select(
        F.col("ym").alias("month"), F.col("n").alias("incident_count"))
    by_cat = grouped.where((F.col("gid") == 6) & F.col("category").isNotNull()).select(
        "category", F.col("n").alias("incident_count"))
    kpis = _kpis_from_area_counts(by_area)
    kpi_rows = kpis.select(F.explode(F.array(
        *[F.struct(F.lit(name).alias("label"), F.col(name).cast("double").alias("value"))
          for name in ("total_incidents", "live_incidents", "high_risk_areas", "risk_index")])).alias("kv")
    ).select(F.lit("kpi").alias("section"), F.col("kv.label").alias("label"), F.lit(0).alias("rank"),
             F.col("kv.value").alias("value"))
    month_rows = by_month.orderBy(F.desc("month")).limit(months)
    month_rows = month_rows.withColumn("rank", F.row_number().over(Window.orderBy("month")).cast("int")).select(
        F.lit("monthly").alias("section"), F.col("month").alias("label"), "rank",
        F.col("incident_count").cast("double").alias("value"))
    area_rows = _ranked(by_area.select("area", F.col("n").alias("incident_count")), "area", top_k).select(
        F.lit("top_areas").alias("section"), F.col("area").alias("label"), "rank",
        F.col("incident_count").cast("double").alias("value"))
    cat_rows = _ranked(by_cat, "category", categories_k).select(
        F.lit("categories").alias("section"), F.col("category").alias("label"), "rank",
        F.col("incident_count").cast("double").alias("value"))
    out = kpi_rows.unionByName(month_rows).unionByName(area_rows).unionByName(cat_rows)
    if metrics is not None:
        out = out.unionByName(metrics_rows(metrics))
    return out


METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc")


def metrics_rows(metrics: DataFrame) -> DataFrame:
    """The saved classifier scores as section 'model' rows, in percent to one decimal."""
    return metrics.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("label"), F.round(F.col(m) * 100.0, 1).alias("value")) for m in METRIC_NAMES]
    )).alias("kv")).select(F.lit("model").alias("section"), F.col("kv.label").alias("label"),
                           F.lit(0).alias("rank"), F.col("kv.value").cast("double").alias("value"))
