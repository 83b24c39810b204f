"""Derived records of a web archive: plain text and metadata for each response.

Every response gives two linked WARC records. The conversion record holds its text;
the metadata record holds its title, language, links and what its source said about
itself. Both refer to the response by record id and keep its address, date, type and
payload digest. Records are built where the response is read, without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN_START = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|table|tr|article|section|nav|header|footer|blockquote|pre|title)\b[^>]*"
                    r"|br\b[^>]*)>", re.I)
_TAG = re.compile(r"<[!/?a-z][^>]*>", re.I)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title\s*>", re.S | re.I)
_LANGUAGE = re.compile(r"<html[^>]*\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"[^\S\n]+")

RECORD = ("record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
          "content_type string, block_digest string, source_digest string, block string, record string")


def digest(data: bytes) -> str:
    """A labelled digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def without_hidden(page: str) -> str:
    """``page`` with a space for every comment, script, style and template. One without an end stays as it is.

    The page is read once from the left: where one kind has no end, no later start of that kind is looked up."""
    parts, done, endless = [], 0, set()
    for start in _HIDDEN_START.finditer(page):
        kind = (start[1] or "").lower()
        if start.start() < done or kind in endless:
            continue
        end = re.compile(rf"</{kind}\s*>" if kind else "-->", re.I).search(page, start.end())
        if end is None:
            endless.add(kind)
            continue
        parts += [page[done:start.start()], " "]
        done = end.end()
    return "".join([*parts, page[done:]])


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    shown = without_hidden(page)
    end = shown.rfind(">") + 1  # no tag ends after this, so none is looked for
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", shown[:end])) + shown[end:])
    lines = (_SPACE.sub(" ", line).strip() for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _flat(value: str) -> str:
    """One header line must stay one line."""
    return " ".join(value.split())


def page_fields(page: str, source_type: str) -> str:
    """Title, language, source type and outgoing links of a page as header-like lines."""
    fields = [("title", html.unescape(m[1])) for m in [_TITLE.search(page)] if m]
    fields += [("language", m[1]) for m in [_LANGUAGE.search(page)] if m]
    fields += [("source-content-type", source_type)]
    fields += [("outlink", html.unescape(a or b or c)) for a, b, c in _LINK.findall(without_hidden(page))]
    return "".join(f"{name}: {_flat(value)}\r\n" for name, value in fields)


def record(kind: str, source: dict, content_type: str, block: str) -> dict:
    """One derived record with its complete WARC form, except for the line break that ends it."""
    data = block.encode("utf-8", "replace")
    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{source['record_id']} {kind}").urn
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{own}>"), ("WARC-Date", source["warc_date"]),
            ("WARC-Refers-To", f"<{source['record_id']}>"), ("WARC-Target-URI", source["target_uri"]),
            ("WARC-Refers-To-Target-URI", source["target_uri"]), ("WARC-Refers-To-Date", source["warc_date"]),
            ("WARC-Block-Digest", digest(data)), ("WARC-Source-Payload-Digest", source["payload_digest"]),
            ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    lines = "".join(f"{k}: {_flat(v)}\r\n" for k, v in head if v)
    return {"record_type": kind, "record_id": own, "refers_to": source["record_id"], "target_uri": source["target_uri"],
            "warc_date": source["warc_date"], "content_type": content_type, "block_digest": digest(data),
            "source_digest": source["payload_digest"], "block": block,
            "record": f"WARC/1.1\r\n{lines}\r\n{data.decode()}\r\n"}


def derive(source: dict) -> list[dict]:
    """The metadata and conversion records of one response; a missing payload gives empty text."""
    page = source["payload"] or ""
    source = source | {"payload_digest": source["payload_digest"] or digest(page.encode("utf-8", "replace"))}
    return [record("metadata", source, "application/warc-fields", page_fields(page, source["content_type"] or "")),
            record("conversion", source, "text/plain; charset=utf-8", plain_text(page))]


def page_responses(pages: DataFrame, captured_at: str) -> DataFrame:
    """Crawled pages (page_id, url, html) as responses with a record id, date, type and payload digest."""
    name = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url"))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return pages.select(
        "page_id", F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *parts)).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(captured_at).alias("warc_date"),
        F.lit("text/html; charset=utf-8").alias("content_type"), F.lit(None).cast("string").alias("payload_digest"),
        F.col("html").alias("payload"))


def build_derivatives(responses: DataFrame, id_col: str) -> DataFrame:
    """Two rows for each response: ``id_col``, the record's fields, its ``block`` and its whole ``record``."""
    fields = ("record_id", "target_uri", "warc_date", "content_type", "payload_digest", "payload")
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                made = [r for row in batch.select(fields).to_pylist() for r in derive(row)]
                ids = batch.column(id_col).take(pa.array([i // 2 for i in range(len(made))], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *[pa.array([r[n] for r in made], pa.string()) for n in names]],
                                                 [id_col, *names])

    kind = responses.schema[id_col].dataType.simpleString()
    return responses.select(id_col, *fields).mapInArrow(run, f"{id_col} {kind}, {RECORD}")


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as compressed WARC files to a new folder, one file per task."""
    records.select("record").write.option("lineSep", "\r\n").option("compression", "gzip").text(path)
