"""Plan shape: analytic jobs stay in JVM expressions and read only the columns they use."""

import pytest

from wardlens.plans import analytics, training


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [analytics.heatmap_cells_job, analytics.dashboard_kpis_job, analytics.top_areas_job,
                                 analytics.monthly_trend_job, training.trend_score_job, training.slot_density_job])
def test_no_python_in_analytic_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scans_are_pruned_and_filtered(spark, small_dir):
    df = analytics.filter_incidents_job(spark, small_dir)
    text = plan_text(df)
    assert "victim_gender" not in text and "premises_description" not in text
    assert "GreaterThanOrEqual(incident_date,2020-01-01)" in text
