"""Prepare a training corpus from raw documents, one written stage after the other.

Quality rules, line deduplication, near-duplicate removal, benchmark
decontamination and source mixing. Each stage reads what the one before it
wrote, so a failed run can be continued from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import decontamination, line_dedup, mixing, near_duplicates, quality
from wardlens.session import work_path
from wardlens.sources.tables import table_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines they share with earlier ones; a document left without words goes."""
    cut = line_dedup.remove_repeated_lines(docs, count_col="_lines_cut")
    return cut.where((F.col("_lines_cut") == 0) | F.col("text").rlike(r"[^ \t-\r]")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of training text in their output shards, mixed by source weight."""
    return mixing.Mix(docs).blocks()


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the mixed training blocks."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_path(spark, "corpus", fresh=True)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
