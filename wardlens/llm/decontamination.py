"""Finding benchmark items inside documents.

Documents are read through windows as long as the items. A window that comes close
to an item shares a word shingle with it, so only windows laid over a shared
shingle are considered. Windows and items get SimHash fingerprints; fingerprints are
cut into one block more than the bits they may differ by, so any two within that
radius agree in a block, and an equality join on blocks finds them all. The
weighted similarity of the shingles then decides.

All steps are DataFrame operations. Benchmark shingles are broadcast only after
their number has been counted; a larger benchmark is joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import settled, window_hashes

BITS = 64
#: Most benchmark shingles that are sent to every task (about 24 bytes each).
BROADCAST_ROWS = 2_000_000


def tokens(text: Column) -> Column:
    """Lower-case words of letters and digits; marks and spacing play no part."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _with_simhash(grams: DataFrame, keys: list[str]) -> DataFrame:
    """One SimHash per group of ``keys`` from its rows of ``gram``."""
    votes = [F.sum(F.expr(f"if(gram & shiftleft(1L, {b}) <> 0, 1, -1)")).alias(f"v{b}") for b in range(BITS)]
    bits = [F.expr(f"if(v{b} > 0, shiftleft(1L, {b}), 0L)") for b in range(BITS)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return grams.groupBy(*keys).agg(*votes).select(*keys, total.alias("print"))


def _blocks(radius: int) -> Column:
    """Numbered blocks of a fingerprint, one more than ``radius``."""
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    return F.explode(F.array(*[F.expr(f"struct({i} AS no, shiftrightunsigned(print, {a}) & {(1 << (b - a)) - 1}L AS bits)")
                               for i, (a, b) in enumerate(zip(edges, edges[1:]))]))


def find_items(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8,
               radius: int = 20, per_text: bool = False) -> DataFrame:
    """(doc_id, item_id, similarity, distance, start_word, n_words): the best window for each item in a document.

    ``similarity`` compares shingles of ``shingle`` words, each weighing as often as it occurs. ``radius`` bounds the
    bits in which fingerprints of such windows differ. Null and empty texts, and items shorter than a shingle, match
    nothing. If an id repeats with other texts, the best window of all of them is returned or, with ``per_text``, one row
    per text with its hash as ``text_hash``."""
    items = settled(benchmark.where("item_id IS NOT NULL").select("item_id", tokens(F.col("text")).alias("tokens"))
                    .select("item_id", F.size("tokens").alias("n_words"),
                            window_hashes(F.col("tokens"), shingle).alias("grams")))
    places = items.select("n_words", F.posexplode("grams").alias("offset", "gram")).distinct()
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)

    grams = window_hashes(tokens(F.col("text")), shingle)
    read = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    row = ["doc_id", "text_hash"]
    windows = (read.select(*row, F.posexplode(grams).alias("at", "gram")).join(places, "gram")
               .select(*row, F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start_word"), "n_words")
               .groupBy(*row).agg(F.collect_set(F.struct("start_word", "n_words")).alias("windows")))
    # Only documents with a shared shingle are read again, for the rest of their windows.
    framed = settled(
        read.join(settled(windows), row).select(*row, "windows", grams.alias("grams"))
        .select(*row, F.explode(F.transform("windows", lambda w: F.struct(
            w["start_word"].alias("start_word"), w["n_words"].alias("n_words"),
            F.slice("grams", w["start_word"] + 1, w["n_words"] - (shingle - 1)).alias("grams")))).alias("w"))
        .select(*row, "w.*").dropDuplicates([*row, "start_word", "n_words"]))

    place = [*row, "start_word", "n_words"]
    seen = _with_simhash(framed.select(*place, F.explode("grams").alias("gram")), place)
    known = _with_simhash(items.select("item_id", "n_words", F.explode("grams").alias("gram")), ["item_id", "n_words"])
    block = _blocks(radius).alias("block")
    near = (seen.select(*place, "print", block)
            .join(known.select("item_id", "n_words", F.col("print").alias("item_print"), block), ["n_words", "block"])
            .select(*place, "item_id", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))).alias("distance"))
            .where(F.col("distance") <= radius).distinct())

    pair = [*place, "item_id", "distance"]
    sides = (near.join(framed, place).select(*pair, F.explode("grams").alias("gram"), F.lit(1).alias("a"), F.lit(0).alias("b"))
             .unionByName(near.join(items.select("item_id", "grams"), "item_id")
                          .select(*pair, F.explode("grams").alias("gram"), F.lit(0).alias("a"), F.lit(1).alias("b"))))
    weights = sides.groupBy(*pair, "gram").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    scored = weights.groupBy(*pair).agg(
        (F.sum(F.least("a", "b")) / F.sum(F.greatest("a", "b"))).alias("similarity")).where(
        F.col("similarity") >= similarity)
    whose = row if per_text else ["doc_id"]
    best = scored.groupBy(*whose, "item_id").agg(F.max(F.struct(
        "similarity", (-F.col("distance")).alias("d"), (-F.col("start_word")).alias("s"), "n_words")).alias("best"))
    return best.select(*whose, "item_id", "best.similarity", (-F.col("best.d")).alias("distance"),
                       (-F.col("best.s")).alias("start_word"), "best.n_words")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without those that contain a benchmark item; columns unchanged."""
    found = find_items(docs, benchmark, shingle, similarity, per_text=True).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = (docs["doc_id"] == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    return docs.join(found, same, "left_anti")
