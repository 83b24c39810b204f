"""Long repeated strings are cut exactly as a count of every string would have it."""

import collections
import hashlib
import random

import numpy as np
import pytest

from wardlens.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string"


def by_counting(rows, length):
    seen = collections.Counter()
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, b in texts:
        seen.update(b[p:p + length] for p in range(len(b) - length + 1))
    out = []
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        out.append((i, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=str)


def result(spark, rows, length):
    return sorted(map(tuple, remove_repeats(spark.createDataFrame(rows, SCHEMA), length).collect()), key=str)


@pytest.mark.parametrize("length", [7, 40, 400])
def test_matches_counting_every_string(spark, length):
    """Texts stitched from a few made-up passages, with odd rows: null, empty, one long letter run, equal rows."""
    rnd = random.Random(length)
    words = ["ab", "cé", "dog", "x", "yyy", "zeta"]
    passages = [" ".join(rnd.choices(words, k=rnd.randint(0, 400))) for _ in range(12)]
    rows = []
    for i in range(30):
        a, b = rnd.choice(passages), rnd.choice(passages)
        s, e = rnd.randint(0, len(a)), rnd.randint(0, len(b))
        rows.append((i, a[s:s + rnd.randint(0, 1500)] + rnd.choice(["", "!", str(rnd.random())]) + b[e:]))
    rows += [(100, None), (101, ""), (102, "a" * 3000), (103, "a" * 399), (104, "ab" * 700),
             (105, passages[0]), (105, passages[0]), (105, passages[1]), (None, passages[2])]
    assert result(spark, rows, length) == by_counting(rows, length)


def test_long_text_spans_several_tiles(spark, monkeypatch):
    import wardlens.llm.repeats as repeats

    rnd = random.Random(1)
    text = "".join(rnd.choices("abcdefgh \n", k=9000))
    texts = [text.encode(), text[2000:5000].encode()]
    monkeypatch.setattr(repeats, "TILE", 1000)
    found = [(t[i], f[i], l[i]) for t, f, l, _, _ in repeats.phrase_hashes(texts, 50) for i in range(len(t))]
    for which, size in enumerate(map(len, texts)):
        starts = [p for t, f, l in found if t == which for p in range(f, l + 1)]
        assert starts == list(range(size - 50 + 1))


def test_empty_table(spark):
    assert result(spark, [], 400) == []
