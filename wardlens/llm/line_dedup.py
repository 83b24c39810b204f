"""Line-level deduplication by aligning overlapping documents.

Two documents overlap when they share a line of several words, however common it
is. Each line names the first document that holds it, so a line shared by a
million documents gives a million links, not pairs. Every later document is
then aligned with the earlier ones it overlaps (patience diff on line hashes) and
loses the blocks they have in common, also where it repeats or moves them. The first holder of a line never loses it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import let, row_key, settled


def _numbered(lines: list) -> list[tuple]:
    """Each line with the number of times it stood before."""
    seen = Counter()
    out = []
    for line in lines:
        out.append((line, seen[line]))
        seen[line] += 1
    return out


def _anchors(a: list, b: list, lo: tuple[int, int], hi: tuple[int, int]) -> list[tuple[int, int]]:
    """Longest increasing run of lines that occur once in both ranges; without any, of equal occurrences of lines."""
    left, right = Counter(a[lo[0]:hi[0]]), Counter(b[lo[1]:hi[1]])
    place = {b[j]: j for j in range(lo[1], hi[1]) if right[b[j]] == 1}
    pairs = [(i, place[a[i]]) for i in range(lo[0], hi[0]) if left[a[i]] == 1 and a[i] in place]
    if not pairs and left.keys() & right.keys():
        place = {x: j for j, x in enumerate(_numbered(b[lo[1]:hi[1]]), lo[1])}
        pairs = [(i, place[x]) for i, x in enumerate(_numbered(a[lo[0]:hi[0]]), lo[0]) if x in place]
    tops, heads, back = [], [], [-1] * len(pairs)
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        back[n] = heads[at - 1] if at else -1
        tops[at:at + 1], heads[at:at + 1] = [j], [n]
    chain, n = [], heads[-1] if heads else -1
    while n >= 0:
        chain.append(pairs[n])
        n = back[n]
    return chain[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Index pairs of equal lines in order: common ends first, then between anchors."""
    matched, todo = [], [((0, 0), (len(a), len(b)))]
    while todo:
        (i, j), (m, n) = todo.pop()
        while i < m and j < n and a[i] == b[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            matched.append((m, n))
        if i < m and j < n and (found := _anchors(a, b, (i, j), (m, n))):
            edges = [*found, (m, n)]
            todo.append(((i, j), edges[0]))
            todo += [(edges[k], edges[k + 1]) for k in range(len(found))]
    return sorted(matched)


def common_lines(lines: list[int], earlier: list[int], telling: set[int]) -> list[int]:
    """Indexes in ``lines`` of the blocks shared with ``earlier`` that hold at least one telling line.

    Aligned blocks come first. A telling line left over, because it is repeated or stands in another order, goes with
    the equal lines around it."""
    out, block, last = [], [], None
    for i, j in [*align(lines, earlier), (-9, -9)]:
        if last is not None and (i, j) != (last[0] + 1, last[1] + 1):
            if any(lines[k] in telling for k in block):
                out += block
            block = []
        block.append(i)
        last = (i, j)
    gone, place = set(out), {x: j for j, x in reversed([*enumerate(earlier)])}
    for i, line in enumerate(lines):
        if i in gone or line not in telling or line not in place:
            continue
        for step in (-1, 1):
            k, j = i + step, place[line] + step
            while 0 <= k < len(lines) and 0 <= j < len(earlier) and k not in gone and lines[k] == earlier[j]:
                gone.add(k)
                k, j = k + step, j + step
        gone.add(i)
    return sorted(gone)


def _align_pairs(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("lines", "telling", "earlier")]
            gone = [common_lines(lines, earlier, {x for x, t in zip(lines, telling) if t})
                    for lines, telling, earlier in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(gone, pa.list_(pa.int32()))],
                                             ["key", "gone"])

    keys = pairs.schema["key"].dataType.simpleString()
    return pairs.select("key", "lines", "telling", "earlier").mapInArrow(run, f"key {keys}, gone array<int>")


def repeated_lines(docs: DataFrame, line_words: int = 5) -> DataFrame:
    """(key, gone): indexes, from 0, of the lines that each document has in common with earlier documents.

    Lines of fewer than ``line_words`` words show no overlap by themselves and only go as part of a block.
    ``key`` is the document's :func:`row_key`, which also gives the order: by doc_id, and among rows that repeat an id by
    a hash of their text. Rows equal in both are one document. Documents without an id take no part."""
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    hashed = settled(docs.where("doc_id IS NOT NULL").select(
        row_key().alias("key"), F.transform(split, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(split, lambda x: x.rlike(r"([^ \t-\r]+[ \t-\r]+){%d}[^ \t-\r]" % (line_words - 1))).alias("telling"))
        .dropDuplicates(["key"]))
    held = hashed.select("key", F.explode(F.array_distinct(F.filter(
        F.arrays_zip("lines", "telling"), lambda x: x["telling"]))["lines"]).alias("line"))
    # Stored first, so that the join has plain shuffles on both sides and a very common line can be split.
    holders = settled(held.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first"))
                      .where("n > 1"))
    pairs = held.join(holders, "line").where("key <> first").select("key", "first").distinct()
    earlier = hashed.select(F.col("key").alias("first"), F.col("lines").alias("earlier"))
    aligned = _align_pairs(pairs.join(earlier, "first").join(hashed, "key"))
    return aligned.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))


def remove_repeated_lines(docs: DataFrame, line_words: int = 5, count_col: str = "n_lines_removed") -> DataFrame:
    """``docs`` with the common blocks cut from later documents, and the number of cut lines in ``count_col``.

    A document without repeated lines keeps its text as it is, and so do null and empty texts. An empty table stays
    empty."""
    gone = repeated_lines(docs, line_words).where(F.size("gone") > 0).select(
        F.col("key").alias("_cut_key"), F.col("gone").alias("_cut_lines"))
    kept = F.array_join(let(F.split("text", "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_cut_lines"), lambda i: F.get(lines, i))), "\n")
    text = F.when(F.col("_cut_lines").isNull(), F.col("text")).otherwise(kept)
    return docs.join(gone, row_key() == gone["_cut_key"], "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.size("_cut_lines"), F.lit(0)).alias(count_col))
