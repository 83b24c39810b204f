"""Combined incidents: historical export rows plus live cases, and the map/dashboard filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORICAL = "historical"
LIVE = "live_db"


def cases_as_incidents(cases: DataFrame) -> DataFrame:
    """Live cases of every status as incident rows tagged ``live_db``; cases without an area are left out."""
    return cases.where(F.col("area").isNotNull()).select(
        "case_id", "area", F.col("crime_type").alias("category"),
        F.col("created_at").alias("incident_ts"),
        F.year("created_at").cast("int").alias("year"),
        F.month("created_at").cast("int").alias("month"),
        F.lit(LIVE).alias("source"),
    )


def combine_sources(incidents: DataFrame, cases: DataFrame) -> DataFrame:
    """Historical rows with an area plus live case rows; repeats kept, nothing trimmed."""
    hist = incidents.where(F.col("area").isNotNull()).select(
        "area", "category", "incident_ts", F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"), F.lit(HISTORICAL).alias("source"))
    live = cases_as_incidents(cases).drop("case_id")
    return hist.unionByName(live)


def _midnight(value) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.to_timestamp(F.lit(value.isoformat()), "yyyy-MM-dd")


def filter_incidents(combined: DataFrame, area: str | None = None, crime_type: str | None = None,
                     date_from=None, date_to=None, literal: bool = False) -> DataFrame:
    """AND of the optional tests: area equal ignoring case, category matching ``crime_type``
    as a case-insensitive regular expression (or a literal with ``literal=True``), and
    ``date_from`` <= incident_ts <= ``date_to`` at midnight. Nulls fail an active test."""
    cond = F.lit(True)
    if area:
        cond = cond & (F.lower(F.col("area")) == F.lit(area.lower()))
    if crime_type:
        if literal:
            cond = cond & F.lower(F.col("category")).contains(crime_type.lower())
        else:
            cond = cond & F.col("category").rlike("(?i)" + crime_type)
    if date_from:
        cond = cond & (F.col("incident_ts") >= _midnight(date_from))
    if date_to:
        cond = cond & (F.col("incident_ts") <= _midnight(date_to))
    # A null in a tested column makes the condition null, which filters the row out.
    return combined.where(cond)
