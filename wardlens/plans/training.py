"""Training-data jobs: ingest, chronological split, labels, fitted statistics and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import aggregates as agg
from wardlens.operators import cleaning, features, monitoring, splits
from wardlens.session import new_version, work_path
from wardlens.sources.tables import read_table

TEST_SIZE = 0.2


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the training-ready incident table, its quarantine and the removed-repeat count as a new
    version under ``out_dir`` and return the written clean table. The newest version replaces earlier
    ones for readers (:func:`wardlens.session.latest_version`); nothing earlier is deleted."""
    out_dir = new_version(out_dir)
    # The distinct rows feed three outputs: materialise them once instead of re-reading and regrouping thrice.
    result = cleaning.ingest_incidents(read_table(spark, data_dir, "incident_reports"), materialise=True)
    result.clean.write.parquet(f"{out_dir}/clean")
    result.quarantine.write.parquet(f"{out_dir}/quarantine")
    result.removed_repeats.write.parquet(f"{out_dir}/removed_repeats")
    return spark.read.parquet(f"{out_dir}/clean")


def incident_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, data_dir, work_path(spark, "incident_ingest"))


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_enriched(read_table(spark, data_dir, "incident_reports"))


def train_part(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE) -> DataFrame:
    """The training rows only, found without ordering the whole table (for fitted statistics)."""
    return splits.training_rows(clean_incidents(spark, data_dir), test_size)


def training_base(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE) -> DataFrame:
    """Clean incidents with ``position`` and ``split``; the sorted layout is checkpointed once."""
    return splits.chronological_split(clean_incidents(spark, data_dir), test_size)


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_base(spark, data_dir).select("position", "case_id", "incident_ts", "area", "split")


def slot_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.slot_density(train_part(spark, data_dir))


def density_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.density_label(training_base(spark, data_dir)).select("position", "split", "density", "label")


def encode_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_categories(train_part(spark, data_dir))


def area_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = features.fit_area_frequency(train_part(spark, data_dir))
    return features.area_frequency(clean_incidents(spark, data_dir).select("area").distinct(), fitted)


def recency_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ref = features.reference_year(train_part(spark, data_dir))
    return features.recency_weight(clean_incidents(spark, data_dir).select("year").distinct(), ref)


def trend_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_incidents(spark, data_dir)
    history = agg.area_monthly_counts(clean)
    keys = clean.where(F.col("year").isNotNull()).select("area", "year", "month").distinct()
    return features.trend_score(keys, history)


def latest_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.latest_trend(agg.area_monthly_counts(clean_incidents(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str, base: DataFrame | None = None):
    """(rows with labels and features, fitted statistics) for the training base."""
    base = base if base is not None else training_base(spark, data_dir)
    stats = features.FittedStatistics(features.train_rows(base))
    gaz = read_table(spark, data_dir, "area_centroids")
    labelled = features.density_label(base)
    feats = features.training_features(labelled, gaz, stats)
    feats = feats.withColumn("risk_target", features.risk_target(
        F.col("label"), F.col("severity"), F.col("recency"), F.col("trend")))
    return feats, stats


def training_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = feature_table(spark, data_dir)
    return feats.select("position", "split", *features.FEATURES)


def risk_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = feature_table(spark, data_dir)
    return feats.select("position", "split", "risk_target")


def stratified_sample_job(spark: SparkSession, data_dir: str, size: int = 40000, seed: int = 42) -> DataFrame:
    labelled = features.density_label(training_base(spark, data_dir))
    train = features.train_rows(labelled).select("position", "label")
    return splits.stratified_sample(train, size=size, seed=seed).orderBy("position")


def time_series_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    n = clean_incidents(spark, data_dir).agg(
        F.floor(F.count(F.lit(1)) * F.lit(1.0 - TEST_SIZE)).cast("long").alias("n"))
    return splits.time_series_folds(n)


def export_aggregates(train: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write area totals and monthly counts of training rows as single headed CSV files."""
    totals = train.groupBy(F.col("area").alias("Area_Name")).agg(F.count(F.lit(1)).alias("Total_Crime_Count"))
    monthly = (train.where(F.col("year").isNotNull())
               .groupBy(F.col("area").alias("Area_Name"), F.col("year").alias("Crime_Year"),
                        F.col("month").alias("Crime_Month"))
               .agg(F.count(F.lit(1)).alias("Crime_Count")))
    # Both tables hold one row per area (per month); one file each is what the dashboard reads.
    totals_path, monthly_path = f"{out_dir}/area_crime", f"{out_dir}/monthly_crime"
    totals.orderBy("Area_Name").coalesce(1).write.option("header", True).csv(totals_path)
    monthly.orderBy("Area_Name", "Crime_Year", "Crime_Month").coalesce(1).write \
        .option("header", True).csv(monthly_path)
    return totals_path, monthly_path


def export_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_version(work_path(spark, "export_aggregates"))
    _, monthly_path = export_aggregates(train_part(spark, data_dir), out)
    schema = "Area_Name string, Crime_Year int, Crime_Month int, Crime_Count bigint"
    return read_aggregate_csv(spark, monthly_path, schema)


def read_aggregate_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported aggregate back; quoted empty fields stay empty strings, bare ones are null."""
    return spark.read.option("header", True).option("nullValue", "\u0000").schema(schema).csv(path)


def model_input_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each month of live cases differs from the rows that the models are trained on."""
    return monitoring.model_input_drift(train_part(spark, data_dir), read_table(spark, data_dir, "crime_cases"))
