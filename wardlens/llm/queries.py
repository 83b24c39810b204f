"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import decontamination, derivatives, licenses, line_dedup, mixing, near_duplicates, quality
from wardlens.llm import repeats, secrets, toxicity
from wardlens.session import work_path
from wardlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _held_out() -> Column:
    """One document in five, by checksum of its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity.fit(docs, _table(spark, data_dir, "labels").where(~_held_out()))).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places, scanned through a new ledger."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.scan_versions(docs, work_path(spark, "secret-ledger", fresh=True))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archive_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records for every crawled page."""
    responses = derivatives.page_responses(_table(spark, data_dir, "pages"), "2025-01-01T00:00:00Z")
    return derivatives.build_derivatives(responses, "page_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing.Mix(_table(spark, data_dir, "documents")).taken()


def near_duplicates_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents with family and confirmation."""
    docs = _table(spark, data_dir, "documents")
    return licenses.find_licenses(docs, licenses.train(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents hold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are cut."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")
