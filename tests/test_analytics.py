"""Analytics jobs against their expected-result SQL, on the regular and the odd data."""

import pytest

from tests.compare import assert_same_rows
from wardlens.plans import analytics as A
from wardlens.plans import analytics_sql as Q

CASES = [
    (A.read_incidents_csv_job, Q.READ_INCIDENTS_CSV_SQL),
    (A.cases_as_incidents_job, Q.CASES_AS_INCIDENTS_SQL),
    (A.combine_sources_job, Q.COMBINE_SOURCES_SQL),
    (A.dedupe_incidents_job, Q.DEDUPE_INCIDENTS_SQL),
    (A.clean_incidents_job, Q.CLEAN_INCIDENTS_SQL),
    (A.filter_incidents_job, Q.FILTER_INCIDENTS_SQL),
    (A.incident_hour_job, Q.INCIDENT_HOUR_SQL),
    (A.calendar_features_job, Q.CALENDAR_FEATURES_SQL),
    (A.area_totals_job, Q.AREA_TOTALS_SQL),
    (A.area_monthly_counts_job, Q.AREA_MONTHLY_COUNTS_SQL),
    (A.area_top_category_job, Q.AREA_TOP_CATEGORY_SQL),
    (A.area_monthly_average_job, Q.AREA_MONTHLY_AVERAGE_SQL),
    (A.geocode_areas_job, Q.GEOCODE_AREAS_SQL),
    (A.heatmap_cells_job, Q.HEATMAP_CELLS_SQL),
    (A.heatmap_tiers_job, Q.HEATMAP_TIERS_SQL),
    (A.dashboard_kpis_job, Q.DASHBOARD_KPIS_SQL),
    (A.filter_facets_job, Q.FILTER_FACETS_SQL),
    (A.monthly_trend_job, Q.MONTHLY_TREND_SQL),
    (A.top_areas_job, Q.TOP_AREAS_SQL),
    (A.category_distribution_job, Q.CATEGORY_DISTRIBUTION_SQL),
    (A.hotspot_share_job, Q.HOTSPOT_SHARE_SQL),
    (A.standardize_areas_job, Q.STANDARDIZE_AREAS_SQL),
    (A.incident_spikes_job, Q.INCIDENT_SPIKES_SQL),
    (A.dashboard_summary_job, Q.DASHBOARD_SUMMARY_SQL),
]


def _no_model(job):
    """Without a saved metrics record the summary holds only the four sections the SQL states."""
    if job is A.dashboard_summary_job:
        return lambda spark, d: A.dashboard_summary_job(spark, d, with_model=False)
    return job


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(_no_model(job)(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(_no_model(job)(spark, odd_dir), duck_odd, sql)


def test_dashboard_adds_model_scores_when_a_record_exists(spark, sf_dir, scratch):
    import json

    # A made-up metrics record for the test.
    record = {"accuracy": 0.7512, "precision": 0.4049, "recall": 0.6251, "f1": 0.491, "roc_auc": 0.8003}
    spark.createDataFrame([(json.dumps(record),)], "value string").write.text(f"{scratch}/metrics")
    rows = A.dashboard_summary_job(spark, sf_dir, metrics_path=f"{scratch}/metrics").where("section = 'model'")
    got = {r.label: r.value for r in rows.collect()}
    assert got == {"accuracy": 75.1, "precision": 40.5, "recall": 62.5, "f1": 49.1, "roc_auc": 80.0}
