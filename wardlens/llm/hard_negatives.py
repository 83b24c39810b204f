"""Hard negatives: for every anchor and each of its closest relatives, rows of other labels that score almost as high.

The search is a vertical scan. Rows are packed into blocks that hold one column per
dimension. For an anchor the columns are read in descending order of the anchor's own
values. After every few columns, the least and the most that the unread ones can still
add tell which rows cannot reach the result any more, and those leave the candidate
bitmap. What is left at the end has exact scores.

Anchors pass over the stored blocks in chunks of bounded size; every task keeps only the
best rows so far of each anchor, so a common label or vector costs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.text import settled
from wardlens.session import work_path

#: Steps per unit when components become whole numbers.
SCALE = 256
#: Whole components are held within this size, so that scores of up to 128 dimensions fit a long.
LARGEST = 1 << 28
#: Values in a block of rows, and columns read between two looks at the candidates.
BLOCK_VALUES, STRIDE = 1 << 20, 8


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector): one row per id, with components floor(256 x).

    Rows without id, label or vector, or with a component that is null or not finite, are left out. If an id
    repeats, its row with the greatest label and vector counts."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    row = F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))
    return rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.max(row).alias("row")).select(
        "vec_id", "row.*")


@dataclass
class Block:
    """Rows stored by dimension. ``low`` and ``high`` bound every column; a shorter vector is filled up with zeros."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        ends = lists.offsets.to_numpy()
        sizes, values = np.diff(ends), lists.values.to_numpy()
        step = max(1, BLOCK_VALUES // max(1, int(sizes.max(initial=1))))
        for at in range(0, len(sizes), step):
            own = sizes[at:at + step]
            table = np.zeros((int(own.max()), len(own)), np.int32)
            row = np.repeat(np.arange(len(own)), own)
            table[np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own), row] = values[
                ends[at]:ends[at + len(own)]]
            parts = [batch.column(c).to_numpy()[at:at + step].astype(np.int64) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.tobytes()], pa.binary()) for part in (*parts, table)], ["ids", "labels", "columns"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for ids, labels, columns in zip(*(batch.column(c) for c in ("ids", "labels", "columns"))):
            own = np.frombuffer(ids.as_py(), np.int64)
            table = np.frombuffer(columns.as_py(), np.int32).reshape(-1, len(own))
            yield Block(own, np.frombuffer(labels.as_py(), np.int64), table, table.min(1), table.max(1))


Wanted = Callable[[np.ndarray, int, int], np.ndarray]


def scan(block: Block, anchor: np.ndarray, candidates: np.ndarray, wanted: Wanted) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``candidates`` (a bitmap over the block) that ``wanted`` keeps to the end.

    ``wanted`` gets the scores so far and the least and the most that the unread columns add to any of them."""
    anchor = anchor[:len(block.columns)].astype(np.int64)
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * block.low[:len(anchor)], anchor * block.high[:len(anchor)]], axis=0)[:, order]
    least, most = np.hstack([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)])
    rows = np.flatnonzero(candidates)
    scores = np.zeros(len(rows), np.int64)
    for at in range(0, max(len(order), 1), STRIDE):
        for d in order[at:at + STRIDE]:
            scores += block.columns[d][rows] * anchor[d]
        read = min(at + STRIDE, len(order))
        keep = wanted(scores, int(least[read]), int(most[read]))
        if not keep.all():
            rows, scores = rows[keep], scores[keep]
        if not len(rows):
            break
    return block.ids[rows], scores


class Best:
    """The ``size`` best rows within ``low`` to ``high``: higher scores first, then smaller ids."""

    def __init__(self, size: int, low: int | None = None, high: int | None = None) -> None:
        self.size, self.low, self.high = size, low, high
        self.ids = self.scores = np.zeros(0, np.int64)

    def wanted(self, scores: np.ndarray, least: int, most: int) -> np.ndarray:
        """Which rows may still belong here. Rows that are certain to lie within the limits raise the bar."""
        sure = np.ones(len(scores), bool)
        if self.low is not None:
            sure = (scores + least >= self.low) & (scores + most <= self.high)
        bars = [self.low] if self.low is not None else []
        if len(self.scores) == self.size:
            bars.append(int(self.scores[-1]))
        if np.count_nonzero(sure) >= self.size:
            bars.append(int(np.partition(scores[sure], -self.size)[-self.size]) + least)
        keep = np.ones(len(scores), bool) if not bars else scores + most >= max(bars)
        return keep if self.high is None else keep & (scores + least <= self.high)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if self.low is not None:
            inside = (scores >= self.low) & (scores <= self.high)
            ids, scores = ids[inside], scores[inside]
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        first = np.lexsort((ids, -scores))[:self.size]
        self.ids, self.scores = ids[first], scores[first]


#: What is looked for: a name for the result and the scores that it allows, without limits if they are None.
Goal = tuple[int, int | None, int | None]


def _found(blocks: DataFrame, anchors: list[tuple[int, int, list[int], list[Goal]]], size: int,
           same_label: bool) -> DataFrame:
    """(anchor_id, goal, vec_id, score): every task's ``size`` best rows for each goal of each anchor."""
    shared = blocks.sparkSession.sparkContext.broadcast(
        [(a, label, np.asarray(vector, np.int32), goals) for a, label, vector, goals in anchors if goals])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[Best(size, low, high) for _, low, high in goals] for *_, goals in shared.value]
        for block in _blocks(batches):
            for (anchor_id, label, vector, _), own in zip(shared.value, best):
                same = block.labels == label
                hits = scan(block, vector, same & (block.ids != anchor_id) if same_label else ~same,
                            partial(_any_wants, own))
                for goal in own:
                    goal.add(*hits)
        for (anchor_id, _, _, goals), own in zip(shared.value, best):
            for (name, _, _), goal in zip(goals, own):
                n = len(goal.ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, anchor_id)), pa.array(np.full(n, name)), pa.array(goal.ids),
                     pa.array(goal.scores)], ["anchor_id", "goal", "vec_id", "score"])

    return blocks.mapInArrow(run, "anchor_id bigint, goal bigint, vec_id bigint, score bigint")


def _any_wants(goals: list[Best], scores: np.ndarray, least: int, most: int) -> np.ndarray:
    return np.any([goal.wanted(scores, least, most) for goal in goals], axis=0)


def _first(found: DataFrame, size: int) -> DataFrame:
    """The ``size`` best rows over all tasks, with their rank from 1."""
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         percent: tuple[int, int] = (30, 90), chunk: int = 16384) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. Scores are inner products
    of the whole-number vectors; higher ones come first, ties by smaller vec_id. An anchor's positives are its first
    rows of the same label. Its negatives for a positive are the first rows of other labels whose score lies between
    ``percent[0]`` and ``percent[1]`` hundredths of the positive's. A positive without such rows gives none, nor does
    one with a negative score, which leaves no room between the two. An empty table gives an empty result."""
    rows = usable(vectors)
    blocks = settled(rows.mapInArrow(_packed, "ids binary, labels binary, columns binary"))
    anchors = rows.where(is_anchor)
    chunks = -(-anchors.count() // chunk) or 1
    folder = work_path(vectors.sparkSession, "hard-negatives", fresh=True)
    for number in range(chunks):
        queries = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == number).collect()
        near = settled(_first(_found(blocks, [(*q, [(0, None, None)]) for q in queries], positives, True), positives))
        limits: dict[int, set[int]] = {}
        for r in near.select("anchor_id", "score").distinct().collect():
            limits.setdefault(r.anchor_id, set()).add(r.score)
        goals = [(*q, [(s, -(-percent[0] * s // 100), percent[1] * s // 100) for s in sorted(limits.get(q.vec_id, ()))
                       if s >= 0]) for q in queries]
        hard = _first(_found(blocks, goals, negatives, False), negatives)
        hard = hard.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("goal")).join(
            hard, ["anchor_id", "goal"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", F.col("goal").alias("positive_score"),
            "negative_score").write.mode("append").parquet(folder)
    return vectors.sparkSession.read.parquet(folder)
