"""Secret scanning over all versions of all files, with a ledger of what was scanned before.

Every version is addressed by the SHA-256 of its text. A blob is read once per
rule version: the ledger remembers which rules, at which version, have seen which
blob, and only unseen pairs are scanned. Findings are then joined back to every
path that holds the blob, so a secret in a thousand copies is searched for once
and reported a thousand times.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


class Rule(NamedTuple):
    """Finds non-overlapping matches from the left whose ``group`` has at least ``shortest`` characters.

    ``version`` must change with the rule, so that blobs are scanned again."""

    kind: str
    pattern: str
    shortest: int
    group: int = 0
    ignore_case: bool = False
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", ASSIGNMENT, 8, group=2, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
)


def scan(text: str, rules: tuple[Rule, ...]) -> list[dict]:
    """All spans that ``rules`` find, in code points, by start and then in the rules' order."""
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)):
            if m.end(rule.group) - m.start(rule.group) >= rule.shortest:
                found.append((m.start(), order, m.end(), rule.kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [scan(text.as_py(), tuple(r for r in rules if r.name in due))
                     for text, due in zip(batch.column("text"), batch.column("due").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("due"), pa.array(spans, kind)],
                                             ["blob", "rules", "spans"])

    return blobs.select("blob", "text", "due").mapInArrow(run, LEDGER)


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The input's columns other than ``text``, and ``spans`` found in each version's whole text.

    ``ledger_path`` is a shared folder. Each run adds the pairs of blob and rule version that it scanned; a run
    that fails adds nothing visible. A null text counts as empty."""
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    versions = versions.select(F.struct(*[c for c in versions.columns if c != "text"]).alias("path"),
                               text.alias("text"), F.sha2(text, 256).alias("blob"))
    ledger = _read_ledger(spark, ledger_path)
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    names = F.array(*[F.lit(r.name) for r in rules])
    due = (versions.groupBy("blob").agg(F.first("text").alias("text"))
           .join(seen, "blob", "left")
           .select("blob", "text", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("due"))
           .where(F.size("due") > 0))
    _scan_blobs(due, rules).write.mode("append").parquet(ledger_path)

    current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.name)])
    order = F.array(*[F.lit(r.kind) for r in rules])
    # A blob may have been scanned by older versions of a rule too; only the current one's findings count.
    valid = F.filter("spans", lambda s: F.array_contains("rules", F.coalesce(current[s["kind"]], F.lit(""))))
    found = (_read_ledger(spark, ledger_path).where(F.size("spans") > 0).select("blob", valid.alias("spans"))
             .groupBy("blob").agg(F.flatten(F.collect_set("spans")).alias("spans"))
             .select("blob", F.array_sort(F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"),
                 s["kind"].alias("kind")))).alias("spans")))
    return versions.select("path", "blob").join(found, "blob", "left").select(
        "path.*", F.coalesce(F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])),
                             F.array().cast(SPANS)).alias("spans"))


def _read_ledger(spark, path: str) -> DataFrame:
    """The ledger as written so far; a path that does not exist yet is an empty ledger."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)
