"""Toxicity scores from character n-grams.

A text is the bag of the n-grams of its words. Every n-gram has an embedding; the
average over the bag goes through a linear softmax, and both are trained together.
An unseen misspelling shares most n-grams with the word it hides, so it scores
alike. Because the layer is linear, scoring needs one number per n-gram bucket,
which makes the model a small table that every task reads texts against.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 17
SIZES = (3, 4, 5)
#: Characters handled at once, which bounds a task's memory for texts of any length.
SLICE = 1 << 19


def buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams in a text's words, word ends included, for a slice of the text at a time."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(codes), SLICE):
        part = codes[at:at + SLICE + SIZES[-1] - 1].copy()
        part[part < 33] = 32
        gaps = np.concatenate([[0], np.cumsum(part == 32)])
        value = part[:len(part) - 1] * np.uint32(0x9E3779B1) + part[1:]
        for n in SIZES:
            if len(part) < n:
                break
            value = value[:len(part) - n + 1] * np.uint32(0x9E3779B1) + part[n - 1:]
            start = np.arange(min(len(value), SLICE))
            inside = gaps[start + n - 1] == gaps[start + 1]
            mixed = value[:len(start)][inside]
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)
            yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


class Model:
    """``values``: an n-gram bucket's part in the log-odds of toxicity; ``bias``: their level for an empty text."""

    def __init__(self, values: np.ndarray, bias: float) -> None:
        self.values, self.bias = values, bias

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for found in buckets(text or ""):
            total, count = total + float(self.values[found].sum(dtype=np.float64)), count + len(found)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(count, 1), -30, 30))))


def _bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and share of the bag for every distinct bucket of every text."""
    rows, columns, shares = [], [], []
    for i, text in enumerate(texts):
        found = [np.unique(b, return_counts=True) for b in buckets(text or "")]
        keys = np.concatenate([k for k, _ in found] or [np.zeros(0, np.int32)])
        n = np.concatenate([c for _, c in found] or [np.zeros(0, np.int64)])
        rows.append(np.full(len(keys), i, np.int32))
        columns.append(keys)
        shares.append((n / max(n.sum(), 1)).astype(np.float32))
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(shares)


def train(texts: list[str | None], labels: list[int], share: float = 0.5, width: int = 4, epochs: int = 16,
          rate: float = 0.1, decay: float = 1e-3, seed: int = 3) -> Model:
    """Fit embeddings and softmax together by AdaGrad; ``share`` is the share of toxic texts to expect when scoring."""
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, np.float32)
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9)).astype(np.float32)
    row, column, part = _bags(texts)
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    scale = 100.0  # a few words in a hundred decide, so averages are small
    embedding = rng.normal(0, 0.01, (1 << BUCKET_BITS, width)).astype(np.float32)
    layer = rng.normal(0, 0.5, (width, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    past = [np.full_like(x, 1e-6) for x in (embedding, layer, bias)]
    for epoch in range(epochs):
        order, speed = rng.permutation(len(texts)), rate * (1 - epoch / epochs)
        for at in range(0, len(order), 256):
            chosen = order[at:at + 256]
            take = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in chosen])
            own = np.repeat(np.arange(len(chosen)), ends[chosen + 1] - ends[chosen])
            cols, parts = column[take], part[take] * scale
            mean = np.stack([np.bincount(own, embedding[cols, d] * parts, len(chosen)) for d in range(width)], 1)
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(chosen)), y[chosen].astype(int)] -= 1
            error *= (weight[chosen] / len(chosen))[:, None]
            back = error @ layer.T
            step = np.stack([np.bincount(cols, back[own, d] * parts, len(embedding)) for d in range(width)], 1)
            step = (step + decay * embedding).astype(np.float32)
            past[0] += step**2
            embedding -= speed * step / np.sqrt(past[0])
            for i, (value, g) in enumerate(((layer, mean.T @ error), (bias, error.sum(0))), 1):
                past[i] += g**2
                value -= (speed * g / np.sqrt(past[i])).astype(np.float32)
    difference = layer[:, 1] - layer[:, 0]
    return Model((embedding @ difference * scale).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> Model:
    """Train on the texts of at most ``per_class`` toxic and as many other labels (doc_id, toxic), picked by hash of id.

    The ids are picked first, so only the chosen texts leave the scan. An id that repeats stands for its first text.
    Without texts of both kinds every text scores near the one known kind."""
    picked = [r for label in (0, 1) for r in labels.where(F.col("toxic") == label).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()]
    ids = docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.sparkSession.createDataFrame(picked, f"doc_id {ids}, toxic int")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text"))
    rows = [(r.text, r.toxic) for r in sorted(texts.collect(), key=lambda r: (r.toxic, str(r.doc_id)))]
    if not rows or len({label for _, label in rows}) < 2:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 5.0 if rows and rows[0][1] else -5.0)
    return train([t for t, _ in rows], [label for _, label in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row: the probability that the whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast((model.values, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            scores = [own.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, score double")
