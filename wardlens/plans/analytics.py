"""Analytics jobs over the incident export and the live case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.time import incident_hour
from wardlens.operators import aggregates as agg
from wardlens.operators import areas, cleaning, combine, dashboard, hotspots, monitoring
from wardlens.session import work_path
from wardlens.sources.incidents import read_incidents, to_canonical
from wardlens.sources.tables import read_table

# Filters a map or dashboard request may carry; these are the values the portal's filter form sends in the demo.
EXAMPLE_FILTERS = {"area": "northgate", "crime_type": "theft|robbery",
                   "date_from": "2020-01-01", "date_to": "2023-12-31"}


def combined_incidents(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Historical plus live incidents. Date bounds, when given, are also applied to the export's raw
    ``yyyy-MM-dd`` text so the parquet reader can skip row groups; only that form parses to a date,
    and it sorts like the dates it names, so the extra test drops nothing the date test keeps."""
    cases = read_table(spark, data_dir, "crime_cases", missing_ok=True)
    raw = read_table(spark, data_dir, "incident_reports")
    if date_from:
        raw = raw.where(F.col("incident_date") >= F.lit(str(date_from)[:10]))
    if date_to:
        raw = raw.where(F.col("incident_date") <= F.lit(str(date_to)[:10]))
    return combine.combine_sources(to_canonical(raw), cases)


def clean_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned canonical incidents (deduplicated first), without the derived time parts."""
    raw = read_table(spark, data_dir, "incident_reports")
    return cleaning.clean_incidents(to_canonical(cleaning.dedupe_incidents(raw)))


def clean_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-ready incidents: cleaned plus hour, weekday and the date's month."""
    return cleaning.clean_enriched(read_table(spark, data_dir, "incident_reports"))


def read_incidents_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_incidents(spark, data_dir)


def cases_as_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine.cases_as_incidents(read_table(spark, data_dir, "crime_cases", missing_ok=True))


def combine_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_incidents(spark, data_dir)


def dedupe_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_incidents(read_table(spark, data_dir, "incident_reports"))


def clean_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_canonical(spark, data_dir)


def filter_incidents_job(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return _filtered(spark, data_dir, filters or EXAMPLE_FILTERS)


def incident_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "incident_reports")
    return raw.select("case_id", "incident_time", incident_hour("incident_time").alias("hour"))


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_enriched(spark, data_dir).select("case_id", "incident_ts", "year", "month", "day_of_week")


def area_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.area_totals(combined_incidents(spark, data_dir))


def area_monthly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.area_monthly_counts(clean_enriched(spark, data_dir))


def area_top_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.area_top_category(clean_canonical(spark, data_dir))


def area_monthly_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.area_monthly_average(agg.area_monthly_counts(clean_enriched(spark, data_dir)))


def geocode_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = clean_canonical(spark, data_dir).select("area").distinct()
    return hotspots.geocode_areas(areas, read_table(spark, data_dir, "area_centroids"))


def _filtered(spark: SparkSession, data_dir: str, filters: dict | None) -> DataFrame:
    filters = filters or {}
    combined = combined_incidents(spark, data_dir, filters.get("date_from"), filters.get("date_to"))
    return combine.filter_incidents(combined, **filters)


def heatmap_cells_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    return hotspots.heatmap_cells(_filtered(spark, data_dir, filters), read_table(spark, data_dir, "area_centroids"))


def heatmap_tiers_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    # Cells are one row per area and feed both the quantiles and the rows: fix them once.
    return hotspots.heatmap_tiers(heatmap_cells_job(spark, data_dir, filters).checkpoint())


def heatmap_refresh_job(spark: SparkSession, data_dir: str, filters: dict | None = None,
                        max_points: int = 12000) -> DataFrame:
    """Map points per area with tier, intensity, counts and commonest category."""
    # Cells are one row per area and feed the quantiles, the points and the thinning: fix them once.
    cells = heatmap_cells_job(spark, data_dir, filters).checkpoint()
    return hotspots.heatmap_points(hotspots.with_tiers(cells), max_points=max_points)


def dashboard_kpis_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    return dashboard.dashboard_kpis(_filtered(spark, data_dir, filters))


def filter_facets_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    combined = combined_incidents(spark, data_dir)
    filtered = _filtered(spark, data_dir, filters if filters is not None else EXAMPLE_FILTERS)
    return dashboard.filter_facets(combined, filtered)


def monthly_trend_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    return dashboard.monthly_trend(_filtered(spark, data_dir, filters))


def top_areas_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    return dashboard.top_areas(_filtered(spark, data_dir, filters))


def category_distribution_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    return dashboard.category_distribution(_filtered(spark, data_dir, filters))


def hotspot_share_job(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    return dashboard.hotspot_share(_filtered(spark, data_dir, filters))


def dashboard_summary_job(spark: SparkSession, data_dir: str, filters: dict | None = None,
                          metrics_path: str | None = None, with_model: bool = True) -> DataFrame:
    """The whole dashboard as long-form rows. When a metrics record exists (by default the current bundle
    of models trained on ``data_dir``), its scores are added as section 'model'."""
    from wardlens.sources.metrics import read_metrics

    metrics = None
    if with_model:
        if metrics_path is None:
            from wardlens.operators.models import current_bundle
            from wardlens.plans.modeling import bundle_root

            current = current_bundle(spark, bundle_root(spark, data_dir))
            metrics_path = f"{current}/metrics" if current else None
        metrics = read_metrics(spark, metrics_path) if metrics_path else None
    return dashboard.dashboard_summary(_filtered(spark, data_dir, filters), metrics=metrics)


def severity_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity weight of every distinct category of the clean incidents."""
    from wardlens.functions.severity import severity

    cats = clean_canonical(spark, data_dir).select("category").distinct()
    return cats.select("category", severity("category").alias("severity"))


def standardize_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard name of every spelling. Incidents and cases are written with it, all their rows and columns kept."""
    out = work_path(spark, "standardize_areas", fresh=True)
    incidents, cases = read_table(spark, data_dir, "incident_reports"), read_table(spark, data_dir, "crime_cases")
    areas.standard_areas(incidents, cases, read_table(spark, data_dir, "area_centroids"),
                         read_table(spark, data_dir, "area_aliases")).write.parquet(f"{out}/standard_areas")
    standard = spark.read.parquet(f"{out}/standard_areas")
    areas.with_standard_area(incidents, "area_name", standard).write.parquet(f"{out}/incident_reports")
    areas.with_standard_area(cases, "area", standard).write.parquet(f"{out}/crime_cases")
    return standard


def incident_spikes_job(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    return monitoring.incident_spikes(clean_enriched(spark, data_dir), min_count)
