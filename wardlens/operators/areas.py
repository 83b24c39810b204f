"""One standard name for every spelling of an area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.text import strip_ws

BLANK_AREA = "Unknown"


def cleaned(name: Column) -> Column:
    """``name`` without white space at its ends; a blank one is unknown."""
    trimmed = strip_ws(name)
    return F.when(trimmed == "", F.lit(BLANK_AREA)).otherwise(trimmed)


def standard_areas(incidents: DataFrame, cases: DataFrame, gazetteer: DataFrame, aliases: DataFrame) -> DataFrame:
    """(spelling, standard_area, historical_rows, live_rows) for every stored area name of both tables.

    Spellings that differ only in case or outer white space, or that an alias leads to the same area, are one area. It
    takes its name from the gazetteer; failing that, from its commonest spelling that needed no alias; failing that,
    from the alias. Equally common names, and aliases that disagree, go by code point."""
    names = incidents.select(F.col("area_name").alias("spelling"), F.lit(1).alias("old"), F.lit(0).alias("live")).unionAll(
        cases.select("area", F.lit(0), F.lit(1)))
    spellings = names.where(F.col("spelling").isNotNull()).groupBy("spelling").agg(
        F.sum("old").alias("historical_rows"), F.sum("live").alias("live_rows"))
    spellings = spellings.withColumn("clean", cleaned(F.col("spelling"))).withColumn("own_fold", F.lower("clean"))
    targets = aliases.where(F.col("alias").isNotNull() & F.col("area").isNotNull()).groupBy(
        F.lower(cleaned(F.col("alias"))).alias("own_fold")).agg(F.min(cleaned(F.col("area"))).alias("alias_area"))
    spellings = spellings.join(targets, "own_fold", "left").withColumn(
        "fold", F.lower(F.coalesce("alias_area", "clean"))).checkpoint()
    official = gazetteer.where(F.col("area").isNotNull()).groupBy(F.lower(cleaned(F.col("area"))).alias("fold")).agg(
        F.min("area").alias("official"))
    by_name = spellings.where(F.col("fold") == F.col("own_fold")).groupBy("fold", "clean").agg(
        F.sum(F.col("historical_rows") + F.col("live_rows")).alias("rows"))
    commonest = by_name.groupBy("fold").agg(F.min_by("clean", F.struct(-F.col("rows"), "clean")).alias("commonest"))
    by_alias = spellings.groupBy("fold").agg(F.min("alias_area").alias("named_by_alias"))
    return spellings.join(official, "fold", "left").join(commonest, "fold", "left").join(by_alias, "fold", "left").select(
        "spelling", F.coalesce("official", "commonest", "named_by_alias").alias("standard_area"), "historical_rows",
        "live_rows")


def with_standard_area(rows: DataFrame, area_col: str, standard: DataFrame) -> DataFrame:
    """Every row of ``rows`` unchanged, plus the standard name of its area (null where it has none)."""
    names = standard.select(F.col("spelling").alias("_spelling"), "standard_area")
    return rows.join(names, rows[area_col] == F.col("_spelling"), "left").drop("_spelling")
