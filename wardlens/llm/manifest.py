"""A Merkle manifest of a dataset, kept as a log of tree nodes in postorder.

Every row is a leaf: the checksum of its fields. The leaves of one group form a binary
tree in key order, and the groups' roots form the tree of the whole dataset, whose root
stands for every byte of every row.

The trees are built by many tasks at once. Each builder takes an aligned run of nodes and
appends what it completes, in the order of completion. In that order a node's place
follows from the sizes of the subtrees before it, so the sibling of any node is found by
calculation, without pointers or a search through the tree. A builder sees a fixed number
of nodes, however large a group is; what it leaves open is taken up by the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import settled
from wardlens.operators.positions import with_positions
from wardlens.session import work_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that one builder completes, from up to 2**SPAN nodes.
SPAN = 12
#: A table with one row per group is sent to every task if it has no more rows than this, and joined by key otherwise.
FEW_GROUPS = 100_000

_LOG = "tree bigint, block bigint, level int, index bigint, leaves bigint, top boolean, position bigint, digest string"
_PROOF = "array<struct<side:string,digest:string>>"


def checksum(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The checksum of a row: every field as ``-`` if null, else its length in UTF-8 bytes, a colon and its value."""
    values = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def position(level: int, index: int, leaves: int) -> int:
    """Where node ``index`` of ``level`` stands in the log of a tree with so many leaves.

    Before it come all nodes over the leaves to its left and its own subtree. The last node of a level may cover
    fewer leaves, but it has a node on every level all the same."""
    before = index << level
    own = min(1 << level, leaves - before)
    return 2 * before - before.bit_count() + sum(-(-own >> j) for j in range(level + 1)) - 1


def _nodes(level: int, span: int, items: pa.Table) -> pa.Table:
    """All nodes that one builder completes from its run of ``items``, in order of completion."""
    items = items.sort_by("index")
    tree, block, leaves = (items.column(c)[0].as_py() for c in ("tree", "block", "leaves"))
    first, digests = items.column("index")[0].as_py(), items.column("digest").to_pylist()
    height, done = (leaves - 1).bit_length(), []
    for at in range(level, min(level + span, height) + 1):
        if at > level:
            first, digests = first >> 1, [checksum("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]
        done += [(position(at, first + i, leaves), at, first + i, d) for i, d in enumerate(digests)]
    places, levels, indexes, digests = zip(*sorted(done))
    n = len(done)
    return pa.table({"tree": [tree] * n, "block": [block] * n, "level": pa.array(levels, pa.int32()), "index": indexes,
                     "leaves": [leaves] * n, "top": [at == height for at in levels], "position": places,
                     "digest": digests})


def _completed(level: int) -> Callable[[pa.Table], pa.Table]:
    span = SPAN

    def run(items: pa.Table) -> pa.Table:
        return _nodes(level, span, items)

    return run


def _append(items: DataFrame, folder: str) -> list[DataFrame]:
    """Write the nodes over ``items`` (tree, index, leaves, digest) to the log and return it by round."""
    rounds: list[DataFrame] = []
    while True:
        path, level = f"{folder}/round-{len(rounds)}", SPAN * len(rounds)
        items.withColumn("block", F.shiftright("index", SPAN)).groupBy("tree", "block").applyInArrow(
            _completed(level), _LOG).write.parquet(path)
        rounds.append(items.sparkSession.read.parquet(path))
        items = _open_nodes(rounds, len(rounds))
        if items.isEmpty():
            return rounds


def _open_nodes(rounds: list[DataFrame], number: int) -> DataFrame:
    """What the rounds before ``number`` leave to it: the highest node of every builder whose tree goes on.

    The round that takes it up writes it again, beside its sibling."""
    return rounds[number - 1].where((F.col("level") == SPAN * number) & ~F.col("top")).select(
        "tree", "index", "leaves", "digest")


def _siblings(level: int, span: int, asked: pa.Table, log: pa.Table) -> pa.Table:
    """``asked`` with the sides and digests of all siblings from each node up to the root."""
    if not asked.num_rows:
        kind = pa.struct({"side": pa.string(), "digest": pa.string()})
        return asked.append_column("proof", pa.array([], pa.list_(kind)))
    leaves = asked.column("leaves")[0].as_py()
    steps, sides, places, digests = (log.column(c).to_pylist() for c in ("step", "side", "position", "digest"))
    above = sorted((s, side, d) for s, side, d in zip(steps, sides, digests) if s is not None)
    node = {p: d for p, d in zip(places, digests) if p is not None}
    own = asked.column("index").to_numpy()
    columns = []
    for at in range(level, min(level + span, (leaves - 1).bit_length())):
        index = own >> (at - level)
        found, back = np.unique(index ^ 1, return_inverse=True)
        there = np.array([i << at < leaves for i in found.tolist()])
        digest = np.array([node[position(at, i, leaves)] if t else None for i, t in zip(found.tolist(), there)], object)
        columns.append((np.where(there[back], np.where(index % 2 == 1, "left", "right"), "none"), digest[back]))
    for _, side, digest in above:
        columns.append((np.full(len(own), side, object), np.full(len(own), digest, object)))
    # One row of the table after the other, each with its steps from the leaf upwards.
    flat = [np.stack([c[k] for c in columns], 1).ravel() if columns else np.zeros(0, object) for k in (0, 1)]
    steps = pa.StructArray.from_arrays([pa.array(f, pa.string()) for f in flat], ["side", "digest"])
    ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * len(columns))
    return asked.append_column("proof", pa.ListArray.from_arrays(ends, steps))


def _with_siblings(level: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    span = SPAN

    def run(asked: pa.Table, log: pa.Table) -> pa.Table:
        return _siblings(level, span, asked, log)

    return run


def _proofs(rounds: list[DataFrame], items: DataFrame, above_roots: DataFrame) -> DataFrame:
    """``items`` (tree, index, leaves and more) with their proofs, found from the roots downwards.

    ``above_roots`` (tree, leaves, step, side, digest) holds what follows after a tree's own root."""
    proofs, last = None, len(rounds) - 1
    for number in range(last, -1, -1):
        level = SPAN * number
        asked = items if number == 0 else _open_nodes(rounds, number).drop("digest")
        asked = asked.withColumn("block", F.shiftright("index", SPAN))
        ends_here = F.col("leaves") > (1 << level) if number else F.lit(True)
        steps = above_roots.where(ends_here & (F.col("leaves") <= (1 << (level + SPAN)))).select(
            "tree", F.lit(0).cast("bigint").alias("block"), "step", "side", "digest")
        if proofs is not None:
            steps = steps.unionByName(proofs.select("tree", F.col("index").alias("block"),
                                                    F.posexplode("proof").alias("step", "s")).select(
                "tree", "block", "step", "s.side", "s.digest"))
        log = rounds[number].select("tree", "block", "position", "digest").unionByName(steps, allowMissingColumns=True)
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema.fields)
        proofs = asked.groupBy("tree", "block").cogroup(log.groupBy("tree", "block")).applyInArrow(
            _with_siblings(level), f"{kinds}, proof {_PROOF}")
    return proofs


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    def step(digest: Column, s: Column) -> Column:
        pair = F.when(s["side"] == "left", F.concat(s["digest"], digest)).when(
            s["side"] == "right", F.concat(digest, s["digest"])).otherwise(digest)
        return F.sha2(pair.cast("binary"), 256)

    return F.aggregate(proof, leaf, step)


def prove(rows: DataFrame, received: dict[str, str] | None = None, fields: Sequence[str] = FIELDS, key: str = "doc_id",
          group: str = "lang", folder: str | None = None) -> DataFrame:
    """Build the manifest of ``rows`` and check every row, as it came back from elsewhere, against its root.

    ``received`` names, for some fields, the column that holds the value that came back; other fields are checked as
    they are stored. Returned per row: key, group, leaf, subroot (of its group), root, proof (all siblings from the
    leaf to the root, each with its side), folded_root (from the row received and the proof) and verified.

    Leaves are in order of key, nulls first, and rows that repeat a key in order of their checksums. Groups are in
    order of their name, null first. The log stays in ``folder``, a new one by default. An empty table has no root
    and gives an empty result."""
    spark, received = rows.sparkSession, received or {}
    folder = folder or work_path(spark, "manifest", fresh=True)
    leaves = settled(rows.select(
        F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest([F.col(f) for f in fields]).alias("leaf"),
        leaf_digest([F.col(received.get(f, f)) for f in fields]).alias("received")))
    ordered = with_positions(leaves, [F.col("group").asc(), F.col("key").asc(), F.col("leaf").asc()])
    groups = ordered.groupBy("group").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("leaves"))
    groups = with_positions(groups, [F.col("start")], position_col="tree", total_col="trees")
    few = groups.count() <= FEW_GROUPS

    def per_group(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    named = per_group(groups.select(F.col("group").alias("_group"), "start", "leaves", "tree"))
    items = ordered.join(named, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("position") - F.col("start")).alias("index"), "leaves", "key", "group", "leaf", "received")
    log = _append(items.select("tree", "index", "leaves", F.col("leaf").alias("digest")), f"{folder}/groups")
    subroots = log[0].where("top")
    for later in log[1:]:
        subroots = subroots.unionByName(later.where("top"))
    whole = groups.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("index"), F.col("trees").alias("leaves"), "subroot",
        F.col("leaves").alias("own_leaves"))
    whole = settled(whole)
    top_log = _append(whole.select("tree", "index", "leaves", F.col("subroot").alias("digest")), f"{folder}/whole")
    root = next((r.digest for r in top_log[-1].where("top").collect()), None)
    nothing = spark.createDataFrame([], "tree bigint, leaves bigint, step int, side string, digest string")
    heads = settled(_proofs(top_log, whole, nothing))
    above = heads.select(F.col("index").alias("tree"), F.col("own_leaves").alias("leaves"),
                         F.posexplode("proof").alias("step", "s")).select("tree", "leaves", "step", "s.*")
    proofs = _proofs(log, items, above)
    subroot = per_group(heads.select(F.col("index").alias("_tree"), "subroot"))
    checked = proofs.join(subroot, F.col("tree") == F.col("_tree")).select(
        F.col("key").alias(key), F.col("group").alias(group), "leaf", "subroot", F.lit(root).alias("root"), "proof",
        folded(F.col("received"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
