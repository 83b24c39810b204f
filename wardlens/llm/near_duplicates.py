"""SimHash near-duplicates, found through deletion-variant signatures.

A document's fingerprint has 64 bits, each the majority over the hashes of its
word shingles. Two fingerprints within two bits of each other differ by at most
one bit in one of their two 32-bit halves. So each half is indexed under 32
variants with one bit deleted; an equality join on the variants brings together
every pair within reach, and the true distance confirms it.

A variant shared by many fingerprints would join quadratically. Those
fingerprints are matched through whole fingerprints with two bits deleted
instead: at most four fingerprints can share such a pattern, and any two that do
are within two bits. Both ways are exact, so the crowd limit changes cost, never
results.

A text without words has fingerprint zero. Copies share a fingerprint and are
linked once, not pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.components import components
from wardlens.llm.text import row_key, settled


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit majority fingerprint of a text's word shingles, as a signed number."""
    # Bytes lower-case A-Z only and split at space and U+0009 to U+000D only.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    ends = np.cumsum([len(t) + 1 for t in tokens]).tolist()
    starts = [0, *ends[:-1]]
    line = b" ".join(tokens)
    hashes = b"".join([xxhash.xxh64_digest(line[i:j - 1], 42)
                       for i, j in zip(starts, ends[min(shingle_words, len(tokens)) - 1:])])
    total, votes = len(hashes) // 8, np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):  # a slice at a time, so a very long text takes little memory
        bits = np.unpackbits(np.frombuffer(hashes[at:at + (1 << 19)], np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, fingerprint bigint")


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 keys: half, deleted bit and what is left of the half."""
    return (prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
            .withColumn("half", F.expr("if(bit < 32, fp & 4294967295L, shiftrightunsigned(fp, 32))"))
            .select("fp", F.expr("shiftleft(bit * 1L, 32) | (half & ~shiftleft(1L, bit % 32))").alias("variant")))


def _links_in_crowds(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that agree once the same two bits are deleted, without comparing pairs."""
    two_bits = F.expr("""explode(flatten(transform(sequence(1, 63), i ->
        transform(sequence(0, i - 1), j -> struct(shiftleft(1L, i) AS i, shiftleft(1L, j) AS j)))))""")
    # Which of the four settings of the two bits occur with the same rest, as a set in four bits.
    shared = (prints.select("fp", two_bits.alias("m"))
              .selectExpr("fp & ~(m.i | m.j) AS rest", "m.i AS i", "m.j AS j",
                          "shiftleft(1, if(fp & m.i <> 0, 2, 0) + if(fp & m.j <> 0, 1, 0)) AS setting")
              .groupBy("rest", "i", "j").agg(F.bit_or("setting").alias("present")).where("bit_count(present) > 1"))
    found = F.expr("""array_compact(array(if(present & 1 <> 0, rest, null), if(present & 2 <> 0, rest | j, null),
        if(present & 4 <> 0, rest | i, null), if(present & 8 <> 0, rest | i | j, null)))""")
    return (shared.select(found.alias("found"))
            .select(F.get("found", F.lit(0)).alias("a"), F.explode(F.slice("found", 2, 3)).alias("b")).distinct())


def links(prints: DataFrame, crowd: int = 64) -> DataFrame:
    """(a, b) pairs that connect all distinct fingerprints ``fp`` within two bits of each other.

    Every pair within reach is connected directly or, in a crowd, through a common neighbour."""
    variants = _variants(prints)
    shared = settled(variants.join(
        variants.groupBy("variant").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "variant"))
    few = shared.where(F.col("n") <= crowd)
    pairs = (few.select("variant", F.col("fp").alias("a"))
             .join(few.select("variant", F.col("fp").alias("b")), "variant")
             .where(F.col("a") < F.col("b")).where(_distance("a", "b") <= 2).select("a", "b").distinct())
    return pairs.unionByName(_links_in_crowds(shared.where(F.col("n") > crowd).select("fp").distinct()))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, crowd: int = 64) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints at most two bits apart.

    ``component_id`` is the smallest doc_id that can be reached over any number of links."""
    marked = settled(fingerprints(docs, shingle_words))
    prints = settled(marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")))
    found = links(prints.select("fp"), crowd)
    ends = (found.join(prints.withColumnsRenamed({"fp": "a", "first_id": "a_id"}), "a")
            .join(prints.withColumnsRenamed({"fp": "b", "first_id": "b_id"}), "b"))
    member = components(ends.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    home = prints.join(member, prints["first_id"] == member["node"], "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(home, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id; columns unchanged.

    Rows that repeat an id with another text are judged by their own text, and of equal rows one stays."""
    keys = settled(near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"), shingle_words).select(
        F.col("doc_id").alias("_key"), (F.col("doc_id") == F.col("component_id")).alias("_first")))
    later = keys.where(~F.col("_first")).select("_key").distinct()
    repeated = settled(keys.where("_first").groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                       .select("_key"))
    kept = docs.withColumn("_key", row_key()).join(later, "_key", "left_anti")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    return kept.join(repeated, "_key", "left_anti").unionByName(
        kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(*docs.columns)
