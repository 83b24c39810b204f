"""Message-table jobs: clean and tag every question, and the lexicons they use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.text import sanitize_text
from wardlens.operators import features, text
from wardlens.plans.training import train_part
from wardlens.sources.tables import read_table

# Fixed instants for messages that name no hour or month, so results do not depend on the clock.
EXAMPLE_HOUR_AS_OF = dt.datetime(2025, 3, 1, 15, 0)
EXAMPLE_MONTH_AS_OF = dt.datetime(2025, 3, 1, 0, 0)


def fitted_lexicons(spark: SparkSession, data_dir: str, base: DataFrame | None = None):
    """(known areas, incident classes, aliases): fitted area and category values of the training
    part and the alias table."""
    train = features.train_rows(base) if base is not None else train_part(spark, data_dir)
    enc = features.encode_categories(train)
    rows = enc.select("kind", "value").collect()
    areas = [r.value for r in rows if r.kind == "area"]
    classes = [r.value for r in rows if r.kind == "category"]
    return areas, classes, alias_pairs(spark, data_dir)


def alias_pairs(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    return [tuple(r) for r in read_table(spark, data_dir, "area_aliases").select("alias", "area").dropna().collect()]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def sanitize_text_job(spark: SparkSession, data_dir: str, max_length: int = 200) -> DataFrame:
    return messages(spark, data_dir).select("message_id", sanitize_text("text", max_length).alias("clean_text"))


def tag_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    areas, _, aliases = fitted_lexicons(spark, data_dir)
    return text.tag_area(messages(spark, data_dir), areas, aliases)


def tag_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, classes, _ = fitted_lexicons(spark, data_dir)
    return text.tag_category(messages(spark, data_dir), classes)


def tag_hour_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXAMPLE_HOUR_AS_OF) -> DataFrame:
    return text.tag_hour(messages(spark, data_dir), as_of)


def tag_month_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXAMPLE_MONTH_AS_OF) -> DataFrame:
    return text.tag_month(messages(spark, data_dir), as_of)


def tag_intent_job(spark: SparkSession, data_dir: str, default_area: str = text.DEFAULT_AREA) -> DataFrame:
    areas, _, aliases = fitted_lexicons(spark, data_dir)
    return text.tag_intent(messages(spark, data_dir), areas, aliases, default_area)
