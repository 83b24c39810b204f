"""Training conversations from trees of chat messages.

A message answers another one, and several messages may answer the same one. Every path
from a first message to one without answers is a conversation. The paths are enumerated
by self-joins that climb from their ends: messages that answer their direct predecessor
form a run, and each join adds the run above. A plain dialogue is one run and needs no
join; the number of joins follows from how deep branches nest, not from how long a
conversation is. The joins carry numbers only; texts are moved once.

The best branches of each tree are written in a template that marks the turns. Control
strings inside a text are escaped, so a text cannot pass for a turn and everything can be
read back. A mask says which characters are the assistant's own and count for the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.text import settled

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LINE_BREAK_IN_ROLE = "<|nl|>"
LEARNT_ROLE = "assistant"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Control strings start with ``<|`` and another character; texts get one more bar there."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and from where to where (end exclusive) it holds the assistant's texts."""
    parts, at, mask = [], 0, []
    for role, text in turns:
        head = TURN_START + escape(role).replace("\n", LINE_BREAK_IN_ROLE) + "\n"
        body = escape(text)
        if role == LEARNT_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, TURN_END]
        at += len(head) + len(body) + len(TURN_END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`write_turns` was given."""
    return [(unescape(role.replace(LINE_BREAK_IN_ROLE, "\n")), unescape(text))
            for role, text in _TURN.findall(formatted)]


def as_replies(dialogues: DataFrame) -> DataFrame:
    """``dialogues`` (conv_id, turn, role, text) as messages that each answer the one before.

    Rows of a conversation are taken by turn, those without one first; equal turns by role and text."""
    keyed = dialogues.select("conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("tie"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "tie")).cast("bigint")
    return keyed.select("conv_id", number.alias("message_id"), "role", "text").select(
        "conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role",
        "text", F.lit(0.0).alias("score"))


def _placed(messages: DataFrame) -> DataFrame:
    """Messages with their ``place`` in their conversation by id."""
    order = Window.partitionBy("conv_id").orderBy("message_id", "parent_id")
    return messages.where(F.col("conv_id").isNotNull()).withColumn("place", F.row_number().over(order))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, branch, parts): the ``branches`` paths with the highest mean score in each conversation.

    ``parts`` lists the runs on the path from the top, as first place and number of messages."""
    order = Window.partitionBy("conv_id").orderBy("place")
    placed = _placed(messages.select("conv_id", "message_id", "parent_id", "score"))
    after = F.coalesce(F.col("parent_id") == F.lag("message_id").over(order), F.lit(False))
    placed = placed.withColumn("starts", F.when(after, 0).otherwise(1)).select(
        "conv_id", "place", "message_id", "parent_id", F.sum("starts").over(order).alias("run"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.sum(F.coalesce("score", F.lit(0.0))).over(order).alias("sum"))
    runs = placed.groupBy("conv_id", "run").agg(
        F.min("place").alias("start"), F.max("place").alias("end"), F.min_by("parent_id", "place").alias("parent_id"),
        F.min(F.struct("place", (F.col("sum") - F.col("score")).alias("v")))["v"].alias("sum_before"),
        F.max(F.struct("place", "sum"))["sum"].alias("sum_end"))
    parents = placed.select("conv_id", F.col("message_id").alias("parent_id"), F.col("place").alias("fork"),
                            F.col("run").alias("above"), F.col("sum").alias("sum_fork"))
    # An answer stands after its message; a reference to a later or unknown message starts a tree of its own.
    forks = runs.where(F.col("parent_id").isNotNull()).join(parents, ["conv_id", "parent_id"]).where(
        F.col("fork") < F.col("start")).groupBy("conv_id", "run").agg(
        F.min(F.struct("fork", "above", "sum_fork")).alias("up"))
    runs = settled(runs.join(forks, ["conv_id", "run"], "left").select(
        "conv_id", "run", "start", "end", "sum_before", "sum_end", "up.*"))
    answered = runs.where(F.col("fork").isNotNull()).select("conv_id", F.col("fork").alias("end")).distinct()

    def part(end: str) -> F.Column:
        return F.array(F.struct("start", (F.col(end) - F.col("start") + 1).alias("size")))

    climbing = runs.join(answered, ["conv_id", "end"], "left_anti").select(
        "conv_id", F.col("end").alias("leaf"), part("end").alias("parts"),
        (F.col("sum_end") - F.col("sum_before")).alias("total"), "fork", "above", "sum_fork")
    paths = climbing.where(F.col("fork").isNull())
    climbing = settled(climbing.where(F.col("fork").isNotNull()))
    higher = runs.select("conv_id", F.col("run").alias("above"), "start", "sum_before", F.col("fork").alias("next_fork"),
                         F.col("above").alias("next_above"), F.col("sum_fork").alias("next_sum"))
    while not climbing.isEmpty():
        climbed = settled(climbing.join(higher, ["conv_id", "above"]).select(
            "conv_id", "leaf", F.concat(part("fork"), "parts").alias("parts"),
            (F.col("total") + F.col("sum_fork") - F.col("sum_before")).alias("total"), F.col("next_fork").alias("fork"),
            F.col("next_above").alias("above"), F.col("next_sum").alias("sum_fork")))
        paths = paths.unionByName(climbed.where(F.col("fork").isNull()))
        climbing = climbed.where(F.col("fork").isNotNull())
    length = F.aggregate("parts", F.lit(0), lambda n, p: n + p["size"])
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / length), "leaf"))
    return paths.select("conv_id", rank.alias("branch"), "parts").where(F.col("branch") <= branches)


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, branch, text, loss_mask) for the best ``branches`` paths of every conversation.

    ``messages`` has conv_id, message_id, parent_id, role, text and score; ids rise with time. A null role or text
    counts as empty, a null score as 0. Paths with equal scores rank by where they end. Messages without conv_id are
    left out, and an empty table gives an empty result."""
    turn = F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = _placed(messages.select("conv_id", "message_id", "parent_id", "role", "text")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    chosen = turns.join(best_paths(messages, branches), "conv_id").select(
        "conv_id", "branch", F.flatten(F.transform("parts", lambda p: F.slice("turns", p["start"], p["size"])))
        .alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = [write_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column("turns")]
            mask = [[{"start": a, "end": b} for a, b in spans] for _, spans in written]
            kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("branch"), pa.array([t for t, _ in written], pa.string()),
                 pa.array(mask, kind)], ["conv_id", "branch", "text", "loss_mask"])

    ids = messages.schema["conv_id"].dataType.simpleString()
    return chosen.mapInArrow(
        run, f"conv_id {ids}, branch int, text string, loss_mask array<struct<start:bigint,end:bigint>>")


def audit(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of what can be read back from formatted conversations, to compare with their source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, mask in zip(batch.column("text").to_pylist(), batch.column("loss_mask").to_pylist()):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in mask)
                digests = [hashlib.sha256(t.encode()).hexdigest()
                           for t in ("".join(f"{role}\n{body}\n" for role, body in turns), learnt)]
                rows.append((len(turns), digests[0], len(learnt), digests[1], len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *[pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]],
                ["conv_id", *names])

    ids = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "text", "loss_mask").mapInArrow(
        run, f"conv_id {ids}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")
