"""Mixing sources to target weights.

Each source's words are packed into blocks of fixed length. The mix is a sequence
of slots in output shards: every shard draws how many slots each source gets, and
a pseudorandom permutation of the source's block numbers says which block fills
which slot. A source that is asked for more than it has starts a new permutation,
so no block is used once more often than another. Blocks and slots meet in an
equality join on source and block number.

Every draw depends on the seed and the shard's number only, so reruns and retried
tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.text import row_key, settled, words

#: Keys for running totals: enough to split a source that holds most rows over many tasks.
BUCKETS = 1024


def target_sizes(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Shares of ``total`` in proportion to ``weights``, none above ``most`` times its source's size.

    What a source cannot take is shared again among the others by weight. If all are full the rest is left out."""
    targets = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    left = total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def _before(df: DataFrame, group: str, bucket: str, order: list[str], value: str) -> DataFrame:
    """``df`` plus ``start``, the sum of ``value`` over the group's earlier rows, in two steps by bucket."""
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("in_bucket"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, bucket, F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(
        totals, [group, bucket]).withColumn("start", F.col("bucket_start") + F.col("inside"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each index below ``size`` goes under the permutation that ``key`` picks (a Feistel network)."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):  # a value outside the range is sent on until it comes back inside
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            x = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((x >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _draws(spark, shares: list[float], slots: int, shard_slots: int, seed: int) -> DataFrame:
    """(shard, source_no, n): slots per source in each shard, multinomial over what whole shares leave open."""
    p = np.array(shares) / sum(shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                size = min(shard_slots, slots - shard * shard_slots)
                sure = np.floor(size * p + 1e-9).astype(np.int64)
                rest = np.maximum(size * p - sure, 0) + 1e-12 * (p > 0)
                n = sure + np.random.default_rng([seed, shard]).multinomial(size - sure.sum(), rest / rest.sum())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), shard)), pa.array(np.arange(len(n))),
                                                  pa.array(n)], ["shard", "source_no", "n"])

    return spark.range(-(-slots // shard_slots)).mapInArrow(run, "shard bigint, source_no bigint, n bigint")


def _fill(draws: DataFrame, blocks: list[int], most: float, seed: int) -> DataFrame:
    """(shard, source_no, block) for every slot; slots beyond ``most`` uses of a source's blocks stay empty."""
    held = np.array(blocks, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, source, n, start = (batch.column(c).to_numpy(zero_copy_only=False)
                                       for c in ("shard", "source_no", "n", "start"))
            for lo in range(0, len(n), 256):
                part = slice(lo, lo + 256)
                count = n[part]
                row = np.repeat(np.arange(len(count)), count)
                k = np.arange(len(row)) - (np.cumsum(count) - count)[row] + start[part][row]
                own = source[part][row]
                size = held[own]
                usable = k < np.floor(most * size)
                row, k, own, size = row[usable], k[usable], own[usable], size[usable]
                key = (np.uint64(seed) * np.uint64(1000003) + own.astype(np.uint64)) * np.uint64(1000003) + (
                    k // size).astype(np.uint64) * np.uint64(7919)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard[part][row]), pa.array(own), pa.array(permuted(k % size, size, key))],
                    ["shard", "source_no", "block"])

    return draws.select("shard", "source_no", "n", "start").mapInArrow(
        run, "shard bigint, source_no bigint, block bigint")


class Mix:
    """A planned mix of ``docs`` (doc_id, source, text).

    ``weights`` go to the sources in the order of their names, null last, repeating. ``amount`` is the size of the
    mix in units of all words; no source is used more than ``most`` times. The list of sources is small and held on
    the driver; documents, blocks and slots are not."""

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), amount: float = 1.5, most: float = 2.0,
                 block_words: int = 64, shard_slots: int = 1024, seed: int = 11) -> None:
        spark = docs.sparkSession
        docs = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
        self.texts, self.block_words = docs.select("doc_id", "text", row_key().alias("key")), block_words
        sized = settled(docs.select("source", F.size(words(F.col("text"))).cast("long").alias("size"),
                                    row_key().alias("key")))
        found = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
        names = sorted(found, key=lambda s: (s is None, s or ""))
        sizes = [found[s] for s in names]
        self.targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(names))],
                                    amount * sum(sizes), most)
        blocks = [-(-size // block_words) for size in sizes]
        shares = [t / size * b if size else 0.0 for t, size, b in zip(self.targets, sizes, blocks)]
        slots = round(sum(shares))
        self.sources = spark.createDataFrame(
            [(i, s, size, t) for i, (s, size, t) in enumerate(zip(names, sizes, self.targets))],
            "source_no long, source string, source_size long, target double")
        placed = sized.join(F.broadcast(self.sources), sized["source"].eqNullSafe(self.sources["source"])).select(
            "key", "size", "source_no", "source_size", "target",
            F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).alias("bucket"))
        #: Where each document's words start in its source.
        self.placed = _before(placed, "source_no", "bucket", ["key"], "size")
        if slots:
            draws = _draws(spark, shares, slots, shard_slots, seed).withColumn(
                "bucket", F.floor(F.col("shard") / max(1, -(-slots // shard_slots) // BUCKETS)))
            self.slots = _fill(_before(draws, "source_no", "bucket", ["shard"], "n"), blocks, most, seed)
        else:
            self.slots = spark.createDataFrame([], "shard bigint, source_no bigint, block bigint")

    def taken(self) -> DataFrame:
        """doc_id, size, source_size, target and ``taken``: the words that the mix takes from each document."""
        uses = self.slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
        size = self.block_words
        pieces = self.placed.where("size > 0").select(
            "source_no", "start", "size",
            F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size)))
            .alias("block"))
        inside = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * size)
                  - F.greatest(F.col("start"), F.col("block") * size))
        used = pieces.join(uses, ["source_no", "block"]).groupBy("source_no", "start").agg(
            F.sum(inside * F.col("uses")).alias("taken"), F.lit(True).alias("has_words"))
        return self.placed.join(used, [
            self.placed["source_no"] == used["source_no"], self.placed["start"] == used["start"],
            (self.placed["size"] > 0) == used["has_words"]], "left").select(
            F.col("key.id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))

    def blocks(self) -> DataFrame:
        """The mix itself: shard, source, block, the documents in it and its text, one row per filled slot."""
        size = self.block_words
        starts = self.placed.where("size > 0").select("key", "source_no", "start")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (text, start) in enumerate(zip(batch.column("text"), batch.column("start").to_pylist())):
                    tokens = [t.decode("utf-8", "surrogatepass") for t in
                              text.as_py().encode("utf-8", "surrogatepass").split()]
                    cuts = [0, *range(size - start % size, len(tokens), size), len(tokens)]
                    pieces = [" ".join(tokens[a:b]) for a, b in zip(cuts, cuts[1:])]
                    same = pa.array(np.full(len(pieces), i))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(same), batch.column("source_no").take(same),
                         pa.array(start // size + np.arange(len(pieces))), pa.array(start + np.array(cuts[:-1])),
                         pa.array(pieces, pa.string())], ["doc_id", "source_no", "block", "at", "words"])

        ids = self.texts.schema["doc_id"].dataType.simpleString()
        located = self.texts.dropDuplicates(["key"]).join(starts, "key")
        pieces = located.select("doc_id", "source_no", "text", "start").mapInArrow(
            run, f"doc_id {ids}, source_no bigint, block bigint, at bigint, words string")
        packed = pieces.groupBy("source_no", "block").agg(
            F.array_sort(F.collect_list(F.struct("at", "doc_id", "words"))).alias("pieces"))
        return (self.slots.join(packed, ["source_no", "block"]).join(F.broadcast(self.sources), "source_no")
                .select("shard", "source", "block", F.array_distinct("pieces.doc_id").alias("doc_ids"),
                        F.array_join("pieces.words", " ").alias("text")))
