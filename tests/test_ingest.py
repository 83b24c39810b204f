"""Hour parsing examples, row accounting of the ingest, and versioned output."""

from pyspark.sql import functions as F

from wardlens.functions.time import incident_hour
from wardlens.operators import cleaning
from wardlens.plans import training
from wardlens.session import latest_version
from wardlens.sources.tables import read_table


def test_hour_examples(spark):
    cases = {"2130": 21, "21:30": 21, "2130.0": 21, "100": 1, "7": 7, "0030": 23, "2400": 23, "-5": 0,
             "25:61": 23, None: 12, "": 12, "abc": 12, "nan": 12, "unk": 12, " 845 ": 8, "1e3": 12}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.h for r in df.select("t", incident_hour("t").alias("h")).collect()}
    assert got == cases


def test_rows_are_accounted_for(spark, odd_dir):
    raw = read_table(spark, odd_dir, "incident_reports")
    result = cleaning.ingest_incidents(raw)
    n_in, n_clean, n_q = raw.count(), result.clean.count(), result.quarantine.count()
    removed = result.removed_repeats.first().removed_repeats
    assert n_clean + n_q + removed == n_in
    assert result.clean.where(F.col("incident_ts").isNull() | F.col("area_risk_level").isNull()).count() == 0
    reasons = {r.reason for r in result.quarantine.select("reason").distinct().collect()}
    assert reasons <= {"unusable_date", "missing_risk_level"}


def test_ingest_writes_a_new_version_each_run(spark, small_dir, scratch):
    first = training.ingest(spark, small_dir, scratch)
    second = training.ingest(spark, small_dir, scratch)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    current = latest_version(spark, scratch)
    assert spark.read.parquet(f"{current}/clean").count() == second.count()
