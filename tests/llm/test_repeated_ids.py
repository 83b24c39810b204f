"""Rows that share a doc_id but not a text are told apart, and equal rows count as one document."""

import random

from tests.llm.test_text_operators import SCHEMA, sentence
from wardlens.llm import decontamination, line_dedup, near_duplicates


def test_line_dedup_cuts_only_the_text_that_holds_the_line(spark):
    rnd = random.Random(1)
    shared, *own = [sentence(rnd, 12) for _ in range(8)]
    rows = [(1, f"{own[0]}\n{shared}"), (2, f"{shared}\n{own[1]}"), (2, f"{own[2]}\n{own[3]}"), (3, own[4]), (3, own[4]),
            (None, f"{shared}\n{own[5]}"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = line_dedup.remove_repeated_lines(docs, count_col="cut").collect()
    want = [*rows[:1], (2, own[1]), *rows[2:]]
    assert sorted(map(str, ((r.doc_id, r.text) for r in out))) == sorted(map(str, want))
    assert line_dedup.remove_repeated_lines(docs.where("doc_id > 99")).count() == 0


def test_near_duplicates_keep_one_row_of_each_text(spark):
    rnd = random.Random(2)
    a, b, c, d = (sentence(rnd, 60) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (2, a), (None, c), (7, c), (8, d)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = near_duplicates.keep_first_of_groups(docs)
    assert sorted(r.text for r in kept.collect()) == sorted([a, b, c, d]) and kept.columns == docs.columns
    assert near_duplicates.keep_first_of_groups(docs.where("doc_id > 99")).count() == 0


def test_decontamination_judges_each_text(spark):
    rnd = random.Random(3)
    item, clean = sentence(rnd, 40), sentence(rnd, 80)
    rows = [(1, clean), (1, f"{sentence(rnd, 20)} {item}"), (2, sentence(rnd, 50))]
    bench = spark.createDataFrame([(5, item)], "item_id long, text string")
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, SCHEMA).coalesce(1)
        assert [(r.doc_id, r.item_id) for r in decontamination.find_items(docs, bench).collect()] == [(1, 5)]
        left = decontamination.remove_contaminated(docs, bench).collect()
        assert sorted(r.text for r in left) == sorted([clean, rows[2][1]])
    assert decontamination.find_items(docs.where("doc_id > 99"), bench).count() == 0
    assert decontamination.remove_contaminated(docs, bench.where("item_id > 99")).count() == 3
