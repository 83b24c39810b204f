"""The manifest against trees built by hand, and its positions against a walk of the tree."""

import random

import pytest

from wardlens.llm import manifest
from wardlens.llm.manifest import checksum

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, seen long"


def level_by_level(digests):
    """All levels of a tree, leaves first."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([checksum("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, i):
    out = []
    for level in levels[:-1]:
        out += [level[i ^ 1]] if i ^ 1 < len(level) else []
        i >>= 1
    return out


def walk(levels, level, i, out):
    """Nodes in the order in which a depth-first walk leaves them."""
    if level:
        for child in (2 * i, 2 * i + 1):
            if child < len(levels[level - 1]):
                walk(levels, level - 1, child, out)
    out.append((level, i))
    return out


def test_position_is_the_place_in_a_postorder_walk():
    for n in range(1, 70):
        levels = level_by_level([str(i) for i in range(n)])
        order = walk(levels, len(levels) - 1, 0, [])
        assert [manifest.position(level, i, n) for level, i in order] == list(range(len(order)))


def serial(row):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


@pytest.mark.parametrize("span", [2, 12])
def test_roots_and_proofs(spark, monkeypatch, span):
    monkeypatch.setattr(manifest, "SPAN", span)
    rng = random.Random(4)
    sizes = {"en": 37, "de": 1, None: 5, "é": 16, "fr": 17}
    texts = [None, "", "naïve 😀\n", "x" * 9]
    rows = [(i, rng.choice(["a", None, ""]), lang, rng.choice([None, i]), rng.choice(texts))
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows += [rows[3], (rows[3][0], "other", rows[3][2], 1, "same id, another text")]
    table = spark.createDataFrame([(*r, 0, None if r[3] is None else r[3] + (r[0] % 3 == 0)) for r in rows],
                                  SCHEMA).repartition(4)
    got = {}
    for r in manifest.prove(table, {"n_chars": "seen"}).collect():
        got.setdefault((r.doc_id, r.leaf), []).append(r)
    trees = {}
    for lang in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r[0], checksum(serial(r))) for r in rows if r[2] == lang)
        trees[lang] = own, level_by_level([leaf for _, leaf in own])
    top = level_by_level([levels[-1][0] for _, levels in trees.values()])
    changed = {r[0] for r in rows if r[3] is not None and r[0] % 3 == 0}
    assert sum(map(len, got.values())) == len(rows)
    for number, (own, levels) in enumerate(trees.values()):
        for i, key in enumerate(own):
            want = siblings(levels, i) + siblings(top, number)
            same = got[key]
            assert want in [[s.digest for s in r.proof if s.digest] for r in same]
            assert all(r.subroot == levels[-1][0] and r.root == top[-1][0] for r in same)
            if len(same) == 1 and key[0] != rows[3][0]:
                assert same[0].verified == (key[0] not in changed)


def test_untouched_rows_verify_and_an_empty_table_has_none(spark):
    table = spark.createDataFrame([(i, "s", "en", i, "t", 1, 1) for i in range(9)], SCHEMA)
    assert manifest.prove(table).where("verified").count() == 9
    assert manifest.prove(table.where("doc_id < 0")).count() == 0
    assert manifest.prove(table.where("doc_id = 1")).select("folded_root", "leaf").first()[0] is not None
