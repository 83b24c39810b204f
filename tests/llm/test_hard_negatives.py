"""Hard negatives against a search over all pairs of rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wardlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, score string"


def searched(rows, is_anchor, positives=5, negatives=10):
    kept = {}
    for i, label, vector, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            kept[i] = max(kept.get(i, row), row)
    out = set()
    for a, (label, anchor) in kept.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in kept.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


def vectors(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        vector = [float(round(rng.gauss(0.1, 0.5), 2)) / 2 for _ in range(12)]
        rows.append((i, rng.randrange(4), vector, 0, "x"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_all_pairs(spark, seed):
    rows = vectors(400, seed)
    twin = rows[5][2]
    rows += [(1000 + i, i % 2, twin, 0, None) for i in range(60)]  # ties among many equal vectors
    rows += [(2000, None, twin, 0, ""), (2001, 1, None, 0, ""), (2002, 1, [0.1, math.nan], 0, ""),
             (2003, 1, [None] * 12, 0, ""), (2004, 2, [math.inf] * 12, 0, ""), (2005, 2, [0.5], 0, ""),
             (2006, 3, [], 0, ""), (5, 0, twin, 0, ""), (5, 3, twin, 0, ""), rows[7], rows[7]]
    # Vectors are stored as floats; the search has to see the same values.
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    exact = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    found = hard_negatives.mine(table, F.col("vec_id") % 20 == 0, chunk=16)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == searched(exact, lambda i: i % 20 == 0)


def test_empty_table(spark):
    found = hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0)
    assert found.count() == 0 and found.columns[:3] == ["anchor_id", "positive_id", "rank"]
