"""Measures of a text match a plain count, and the rules keep the columns of what they keep."""

import random
import re

from wardlens.llm.quality import MEASURES, Rule, judge, keep_good

SCHEMA = "doc_id long, text string"


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_plain_counts(spark):
    rnd = random.Random(2)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a " * 5000), (4, "# é|x\r\nb\x0bc d\n\nb\n"), (5, "one " * 8)]
    for i in range(60):
        words = [f"w{rnd.randrange(6)}" for _ in range(rnd.randrange(120))]
        rows.append((10 + i, "".join(w + rnd.choice(" \n\t") for w in words)))
    rows.append((3, "same id, other text"))
    got = judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = plain_measures(r.row.text)
        assert tuple(r[m] for m in MEASURES[:5]) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_rule_table_and_clashing_columns(spark):
    text = "the cat and the dog were in the house by the sea " + " ".join(f"word{i}" for i in range(30))
    df = spark.createDataFrame([(1, text, 5, "x"), (2, text + " ###" * 60, 6, "y")],
                               "doc_id long, text string, words int, kept string")
    kept = keep_good(df)
    assert kept.columns == df.columns and [r.doc_id for r in kept.collect()] == [1]
    strict = (Rule("long", "n_words", lowest=1000),)
    assert keep_good(df, strict).count() == 0
    assert all("long" in r.failed_rules for r in judge(df, strict).collect())


def test_runs_without_python(spark, small_dir):
    plan = judge(spark.read.parquet(f"{small_dir}/documents.parquet"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan
