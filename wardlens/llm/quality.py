"""Quality rules: a threshold table compiled into one projection over each text's measures.

The rules read length, symbol, stop-word and line ratios. Everything is built
from Spark's own functions, so the whole test runs inside the scan's stage with
no shuffle. A null text counts as empty; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import let, window_hashes, words


class Rule(NamedTuple):
    """Rejects a text whose ``measure`` (an SQL expression over the measures) leaves [lowest, highest]."""

    name: str
    measure: str
    lowest: float | None = None
    highest: float | None = None


#: Characters that mark up tables, code and hashtags.
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be but by for from in is it not of on or that the this to was with "
    "au avec dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "auf das dem den der des die ein eine für ich ist mit nicht sich sie und von zu "
    "al con del el ella es las lo los no para por se su una y"
).split()

#: Texts that are unusable whatever the rule table says: nearly empty or mostly repeating themselves.
BASE_RULES = (
    Rule("too_short", "n_words", lowest=20),
    Rule("repeats_itself", "100 * n_repeat_words - 30 * n_words", highest=0),
)

RULES = (
    Rule("word_length", "word_chars / n_words", lowest=2, highest=20),
    Rule("symbols", "n_symbols / n_words", highest=0.5),
    Rule("stop_words", "n_stop_words / n_words", lowest=0.01),
    Rule("repeated_lines", "n_dup_lines / n_lines", highest=0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def _repeated_words(hashes: Column, size: int) -> Column:
    """Words lying in windows of ``size`` words that occur twice or more, from the windows' hashes."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(entries, entry, j):
        return F.get(entries, j)["h"] == entry["h"]

    starts = let(ordered, lambda s: F.array_compact(F.transform(
        s, lambda e, j: F.when(same(s, e, j - 1) | same(s, e, j + 1), e["i"]))))
    covered = let(F.sort_array(starts), lambda p: F.aggregate(
        F.transform(p, lambda x, j: F.coalesce(F.least(F.get(p, j + 1) - x, F.lit(size)), F.lit(size))),
        F.lit(0), lambda total, n: total + n))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)


def with_measures(docs: DataFrame, text_col: str = "text", window: int = 8) -> DataFrame:
    """Each input row as the struct ``row`` next to the measures of its text.

    Keeping the row apart lets the input have columns of any name."""
    stop_words = [form for word in STOP_WORDS for form in (word, word.capitalize())]
    split = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "row", "text", words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    hashed = split.select("*", window_hashes(F.col("words"), window).alias("windows"))
    return hashed.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        let(F.col("windows"), lambda hashes: _repeated_words(hashes, window)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"))


def failed(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of measures breaks; a ratio without a denominator breaks none."""
    def broken(rule: Rule) -> Column:
        value = F.expr(_division(rule.measure))
        tests = [value < rule.lowest] if rule.lowest is not None else []
        tests += [value > rule.highest] if rule.highest is not None else []
        return reduce(lambda a, b: a | b, tests)

    return F.array_compact(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]))


def _division(measure: str) -> str:
    """``a / b`` as a division that gives null when b is 0, whatever the session's ANSI setting."""
    top, slash, bottom = measure.partition(" / ")
    return f"try_divide({top}, {bottom})" if slash else measure


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``row``, the measures, ``base_failed``, ``failed_rules`` and ``kept`` for every document."""
    measured = with_measures(docs, text_col)
    judged = measured.select("*", failed(BASE_RULES).alias("base"), failed(rules).alias("own"))
    return judged.select(
        "row", *MEASURES, (F.size("base") > 0).alias("base_failed"),
        F.concat("base", "own").alias("failed_rules"), (F.size("base") + F.size("own") == 0).alias("kept"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that break no rule, with their columns unchanged."""
    return judge(docs, rules, text_col).where("kept").select("row.*")
