"""Removal of long repeated strings through prefix-free parsing.

A rolling hash cuts every text into phrases: each possible start of a long
string belongs to the position with the smallest rolling hash shortly after it
(its trigger), so equal strings have equal triggers wherever they stand. The
corpus order of the suffixes then comes from two small orders instead of one
over all bytes: the order of what follows the triggers (the parse) and the order
of the phrases before them (the dictionary). Only neighbours that agree over the
full length matter here, so both orders compare fingerprints of fixed stretches,
which Spark can group by hash without sorting the corpus.

1. ``core``: the bytes that every long string with this trigger must contain. A
   core that occurs once rules out the whole phrase.
2. ``whole``: the bytes of all the phrase's strings together. If it occurs again,
   all of them do.
3. Phrases at the edge of a repeated passage are cut out, once for each distinct
   phrase, and compared in the same way in ever finer parts, down to single starts.

Work and shuffles are proportional to the text: copies add rows that combine
before the shuffle, never pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import row_key, settled

#: Texts are hashed in tiles of about this many bytes, which bounds a task's memory.
TILE = 1 << 20
_TRIGGER = 16
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class _Hashes:
    """Hashes of any stretch of a byte string in constant time."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(_Hashes._up) <= len(data):
            size = max(len(data) + 1, 2 * TILE)
            for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(_Hashes, name, np.cumprod(powers, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _Hashes._up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * _Hashes._down[start]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _tiles(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts joined into tiles: bytes, starts of strings of ``length``, and the text and shift of each start."""
    pieces, size = [], 0

    def joined():
        data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
        sizes = np.array([len(p) for _, _, p in pieces])
        counts, offsets = sizes - length + 1, np.cumsum(sizes) - sizes
        first = np.repeat(offsets - (np.cumsum(counts) - counts), counts)
        starts = np.arange(counts.sum()) + first
        return (data, starts, np.repeat([i for i, _, _ in pieces], counts),
                np.repeat(np.array([at for _, at, _ in pieces]) - offsets, counts))

    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, TILE):
            pieces.append((i, at, text[at:at + TILE + length - 1]))
            size += len(pieces[-1][2])
            if size >= TILE:
                yield joined()
                pieces, size = [], 0
    if pieces:
        yield joined()


def phrase_hashes(texts: list[bytes], length: int, width: int | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first, last, core, whole) for each run of string starts that share a trigger.

    ``width`` cuts the runs into parts of at most so many starts, counted back from the trigger."""
    reach = 1 << ((2 * length // 3).bit_length() - 1)  # how far ahead of a start its trigger may lie
    width = min(width or reach, reach)
    trigger = min(_TRIGGER, length - reach + 1)
    for data, starts, text, shift in _tiles(texts, length):
        hashes = _Hashes(data)
        at = np.arange(len(data) - trigger + 1)
        # The smallest rolling hash wins; the position in the low bits settles ties and names the winner.
        lowest = (hashes.of(at, at + trigger) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        step = 1
        while step < reach:
            lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
            step *= 2
        owner = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        part = (owner - starts) // width
        change = np.flatnonzero((np.diff(owner) != 0) | (np.diff(part) != 0) | (np.diff(text) != 0)
                                | (np.diff(starts) != 1)) + 1
        lo, hi = np.concatenate([[0], change]), np.concatenate([change, [len(starts)]]) - 1
        first, last, own = starts[lo], starts[hi], owner[lo]
        near = own - part[lo] * width  # the part's possible start that is nearest to the trigger
        core = hashes.of(near, near - width + 1 + length)
        place = ((own - first) * (1 << 20) + (last - first)).astype(np.uint64)
        whole = hashes.of(first, last + length) ^ (place * np.uint64(_BASE))
        yield text[lo], first + shift[lo], last + shift[lo], core, whole


def _encoded(column: pa.Array) -> list[bytes]:
    return [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in column]


def _phrases(pieces: DataFrame, length: int, width: int | None) -> DataFrame:
    """The runs of string starts in ``pieces`` (key, at, data), placed in the text that each piece was cut from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy()
            for text, first, last, core, whole in phrase_hashes(batch.column("data").to_pylist(), length, width):
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(rows), batch.column("at").take(rows), pa.array(first + at[text]),
                     pa.array(last + at[text]), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["key", "at", "first", "last", "core", "whole"])

    key = pieces.schema["key"].dataType.simpleString()
    return pieces.select("key", "at", "data").mapInArrow(
        run, f"key {key}, at bigint, first bigint, last bigint, core bigint, whole bigint")


def _compare(phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose strings all occur again, and one of each kind of run that needs a closer look, by piece."""
    # Stored first, so that the join has plain shuffles on both sides and a very common core can be split.
    cores = settled(phrases.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"))
    shared = settled(phrases.join(cores, "core"))
    wholes = settled(shared.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at", "first", "last")).alias("one")))
    repeated = shared.join(wholes.where("n > 1").select("core", "whole"), ["core", "whole"])
    mixed = wholes.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("rarest")).where(
        "kinds > 1 AND rarest = 1").select("core")
    edges = wholes.join(mixed, "core").select("one.*").groupBy("key", "at").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    return repeated.select("key", "first", "last"), edges


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """The texts without the bytes that strings starting in ``runs`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(_encoded(batch.column("text")), batch.column("runs").to_pylist()):
                kept, spans, removed, end = [], 0, 0, 0
                for first, last in sorted((r["first"], r["last"] + length) for r in runs or []):
                    if first > end or not spans:
                        spans += 1
                        kept.append(text[end:first])
                        removed, end = removed + last - first, last
                    elif last > end:
                        removed, end = removed + last - end, last
                rest = b"".join([*kept, text[end:]])
                rows.append((len(text), removed, spans, hashlib.sha256(rest).hexdigest(), rest))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(),
                                                                   pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "runs").mapInArrow(
        run, f"doc_id {ids}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut from every text each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and ``kept``, the remaining
    bytes. Texts are judged as given, not after earlier cuts, and count as UTF-8; a null text is empty. Strings are
    compared by 64-bit fingerprints. ``length`` must be at least 4."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", row_key().alias("key"))
    pieces = keyed.select("key", F.lit(0).cast("long").alias("at"), F.col("text").cast("binary").alias("data"))
    repeated, edges = _compare(_phrases(pieces, length, None))
    for width in (16, 1):
        strings = F.transform("runs", lambda r: F.struct(r["first"].alias("at"), F.substring(
            "data", r["first"] - F.col("at") + 1, r["last"] - r["first"] + length).alias("data")))
        pieces = settled(pieces.join(edges, ["key", "at"]).select("key", F.explode(strings).alias("s"))
                         .select("key", "s.*"))
        finer, edges = _compare(_phrases(pieces, length, width))
        repeated = repeated.unionByName(finer)
    runs = repeated.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return _cut(keyed.join(runs, "key", "left"), length)
