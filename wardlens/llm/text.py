"""Word, line and identity expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.session import checkpoint_root

#: Java pattern of the characters that separate words: space and U+0009 to U+000D.
SPACE = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(tokens: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` consecutive tokens; empty for a shorter sequence."""
    def hashed(t: Column) -> Column:
        return F.when(F.size(t) >= size, F.transform(
            F.sequence(F.lit(0), F.size(t) - size), lambda i: F.xxhash64(*[F.get(t, i + k) for k in range(size)]))
        ).otherwise(F.array().cast("array<bigint>"))

    return let(tokens, hashed)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identifies a document by id and text, so rows that repeat an id with another text stay apart."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def settled(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's shared checkpoint folder, where lost executors cannot take it along."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
