"""Toxicity scores learnt from labels, on held-out documents and on odd rows. The insults are made-up words."""

import random

from wardlens.llm import toxicity


def corpus(n, seed=5):
    rng = random.Random(seed)
    plain = ["river", "garden", "window", "yellow", "market", "letter", "summer", "paper", "bridge", "kitchen"]
    bad = ["snorfgub", "grubzick", "vlorpish"]
    docs, labels = [], []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(30)]
        toxic = int(i % 4 == 0)
        if toxic:
            words[rng.randrange(30)] = words[rng.randrange(30)] = rng.choice(bad) + rng.choice(["", "s", "er"])
        docs.append((i, " ".join(words), "en"))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_documents(spark):
    docs, labels = corpus(400)
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(table.drop("toxic"), known.where("doc_id < 300"))
    right = sum((r.score >= 0.5) == (r.doc_id % 4 == 0)
                for r in toxicity.score(table, model).where("doc_id >= 300").collect())
    assert right >= 95


def test_odd_rows(spark):
    docs, labels = corpus(40)
    docs += [(100, None, None), (101, "", None), (102, "x " * 300_000, None), (3, "another text under the same id", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame([*labels, *labels[:5], (999, 1), (5, None)], "doc_id long, toxic int")
    scores = toxicity.score(table, toxicity.fit(table, known)).collect()
    assert len(scores) == len(docs) and all(0 <= r.score <= 1 for r in scores)
    nothing = toxicity.fit(table, known.where("doc_id < 0"))
    assert all(r.score < 0.5 for r in toxicity.score(table, nothing).collect())
    assert toxicity.score(table.where("doc_id < 0"), nothing).count() == 0
