"""Deduplicate, clean and enrich raw incident rows for training.

Repeats are removed on the raw export (every column equal, nulls equal) before
any trimming, with one grouping pass that yields both the distinct rows and the
number of removed copies. Cleaning fills missing text, trims area and category
with Python's notion of white space, and sends rows without a usable date or
risk level to a quarantine with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.text import strip_ws
from wardlens.functions.time import incident_hour, weekday_monday0
from wardlens.schemas import CLEAN_INCIDENTS, INCIDENTS
from wardlens.sources.incidents import to_canonical

UNKNOWN = "Unknown"


def dedupe_with_counts(raw: DataFrame) -> DataFrame:
    """Distinct rows of ``raw`` with ``_copies``, how many stored rows each stands for."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))


def dedupe_incidents(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row; every column compared exactly, null equal to null."""
    return dedupe_with_counts(raw).drop("_copies")


def removed_repeats(counted: DataFrame) -> DataFrame:
    """One row: how many stored rows were dropped as repeats."""
    return counted.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("removed_repeats"))


def fill_and_trim(incidents: DataFrame) -> DataFrame:
    """Fill missing text fields and trim area and category; letter case is kept."""
    return incidents.select(
        "case_id", "incident_ts", "incident_time",
        strip_ws(F.coalesce(F.col("area"), F.lit(UNKNOWN))).alias("area"),
        strip_ws(F.coalesce(F.col("category"), F.lit(UNKNOWN))).alias("category"),
        F.coalesce(F.col("victim_gender"), F.lit("U")).alias("victim_gender"),
        F.coalesce(F.col("premises"), F.lit(UNKNOWN)).alias("premises"),
        "area_risk_level", "year", "month",
    )


def quarantine_reason() -> F.Column:
    return (F.when(F.col("incident_ts").isNull(), F.lit("unusable_date"))
            .when(F.col("area_risk_level").isNull(), F.lit("missing_risk_level")))


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Clean canonical incidents (already deduplicated): fill, trim, drop undated or unrated rows."""
    filled = fill_and_trim(incidents)
    return filled.where(F.col("incident_ts").isNotNull() & F.col("area_risk_level").isNotNull()) \
        .select(*INCIDENTS.fieldNames())


def enrich(clean: DataFrame) -> DataFrame:
    """Add hour, weekday and the date's month; year stays as filed."""
    return clean.select(
        "case_id", "incident_ts", "incident_time", "area", "category", "victim_gender", "premises",
        "area_risk_level", F.col("year").cast("int").alias("year"),
        F.month("incident_ts").cast("int").alias("month"),
        incident_hour("incident_time").alias("hour"),
        weekday_monday0("incident_ts").alias("day_of_week"),
    )


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    removed_repeats: DataFrame


def ingest_incidents(raw: DataFrame, materialise: bool = False) -> IngestResult:
    """Deduplicate raw export rows, clean and enrich them, and split off the quarantine.

    With ``materialise`` the distinct rows are checkpointed once, for callers that
    write several of the outputs."""
    counted = dedupe_with_counts(raw)
    if materialise:
        counted = counted.checkpoint()
    canonical = to_canonical(counted.drop("_copies"))
    filled = fill_and_trim(canonical).withColumn("reason", quarantine_reason())
    clean = enrich(filled.where(F.col("reason").isNull()).drop("reason")).select(*CLEAN_INCIDENTS.fieldNames())
    quarantine = filled.where(F.col("reason").isNotNull())
    return IngestResult(clean=clean, quarantine=quarantine, removed_repeats=removed_repeats(counted))


def clean_enriched(raw: DataFrame) -> DataFrame:
    """The training-ready incident rows of a raw export, without writing anything."""
    canonical = to_canonical(dedupe_incidents(raw))
    return enrich(clean_incidents(canonical))
