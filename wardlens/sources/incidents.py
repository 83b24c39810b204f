"""Read the raw incident export into the canonical incident schema.

The export may arrive as parquet or as headed CSV; either way columns are
chosen by name against a fixed schema, so extra or reordered columns do no
harm. Dates are parsed strictly as ``yyyy-MM-dd`` at midnight UTC; anything
else (empty, words, impossible dates) becomes null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.schemas import INCIDENT_EXPORT
from wardlens.sources.tables import conform, read_table

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a timestamp at midnight; null for any other form or an impossible date."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def read_incident_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw export rows with the export's fixed schema. CSV is read as text, then cast by name."""
    if fmt == "csv":
        # Without a schema and without inference every column is read as text under its header name.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return _cast_csv(raw)
    return conform(spark.read.parquet(path), INCIDENT_EXPORT)


def _cast_csv(raw: DataFrame) -> DataFrame:
    cols = []
    for f in INCIDENT_EXPORT.fields:
        if f.name in raw.columns:
            c = F.col(f.name)
            cols.append((c.try_cast(f.dataType) if f.dataType != T.StringType() else c).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def to_canonical(raw: DataFrame) -> DataFrame:
    """Rename export columns to the canonical incident schema; no trimming or re-casing."""
    return raw.select(
        F.col("case_id"),
        parse_iso_date(F.col("incident_date")).alias("incident_ts"),
        F.col("incident_time"),
        F.col("area_name").alias("area"),
        F.col("crime_category").alias("category"),
        F.col("victim_gender"),
        F.col("premises_description").alias("premises"),
        F.col("area_risk_level"),
        F.col("crime_year").alias("year"),
        F.col("crime_month").alias("month"),
    )


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident export of ``data_dir`` in canonical form, one row per stored row."""
    return to_canonical(read_table(spark, data_dir, "incident_reports"))
