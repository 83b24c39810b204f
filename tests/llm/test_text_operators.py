"""The remaining corpus operators on small made-up texts, against plain versions or known answers."""

import random
import re

from wardlens.llm import decontamination, derivatives, licenses, line_dedup, mixing, secrets, toxicity

SCHEMA = "doc_id long, text string"


def sentence(rnd, n):
    return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(n))


def test_secrets_and_ledger(spark, scratch):
    """Made-up credentials; a second run scans nothing new and a new rule version scans again."""
    rows = [(1, "é PassWord: 'abcdefgh12' x"), (2, "AKIA" + "Q" * 12 + " " + "0a" * 16), (3, None), (4, "token=short"),
            (5, "AKIA" + "Q" * 12 + " " + "0a" * 16), (5, "same id")]
    docs, path = spark.createDataFrame(rows, SCHEMA), f"{scratch}/ledger"
    def run(rules=secrets.RULES):
        return sorted((r.doc_id, tuple(tuple(s) for s in r.spans)) for r in
                      secrets.scan_versions(docs, path, rules).collect())
    first = run()
    both = (("access", 0, 16), ("hex", 17, 49))
    assert first == [(1, (("assign", 2, 23),)), (2, both), (3, ()), (4, ()), (5, ()), (5, both)]
    size = spark.read.parquet(path).count()
    assert run() == first and spark.read.parquet(path).count() == size == 5
    changed = (secrets.Rule("access", "AKIA[A-Z]+", 17, version=2), *secrets.RULES[2:])
    assert [s for _, s in run(changed)][1] == (("hex", 17, 49),)


def test_mix_reaches_targets(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["a", "b", "c", None]), sentence(rnd, rnd.randint(0, 900))) for i in range(120)]
    rows += [(500, "a", None), (501, "b", ""), (7, "a", "twice"), (7, "a", "twice")]
    mix = mixing.Mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), block_words=16)
    taken = mix.taken().collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in taken)
    for target in {r.target for r in taken}:
        assert abs(sum(r.taken for r in taken if r.target == target) - target) < 0.03 * target + 64
    blocks = mix.blocks().collect()
    assert sum(len(b.text.split()) for b in blocks) == sum(r.taken for r in taken)
    assert sorted(map(str, taken)) == sorted(map(str, mix.taken().collect()))


def test_targets_share_the_excess():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1], 450) == [200, 500 / 3, 250 / 3]
    assert mixing.target_sizes([0, 10], [5, 2], 15) == [0, 15]


def test_line_dedup_cuts_later_copies(spark):
    rnd = random.Random(6)
    lines = [sentence(rnd, 9) for _ in range(12)]
    rows = [(1, "\n".join(lines[:6])), (2, "\n".join(["own words stand here for sure", *lines[2:5], "an end"])),
            (3, "\n".join(lines[6:])), (4, None), (5, ""), (6, "\n".join(lines[:6]))]
    out = {r.doc_id: (r.text, r.n_lines_removed) for r in
           line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: (rows[0][1], 0), 2: ("own words stand here for sure\nan end", 3), 3: (rows[2][1], 0),
                   4: (None, 0), 5: ("", 0), 6: ("", 6)}


def test_line_dedup_cuts_a_common_paragraph_from_unrelated_texts(spark):
    rnd = random.Random(8)
    shared = sentence(rnd, 60)
    own = [(sentence(rnd, 9), sentence(rnd, 9)) for _ in range(30)]
    docs = spark.createDataFrame([(i, f"{a}\n{shared}\n{b}") for i, (a, b) in enumerate(own)], SCHEMA)
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert out == {i: f"{a}\n{shared}\n{b}" if i == 0 else f"{a}\n{b}" for i, (a, b) in enumerate(own)}


def test_alignment_pairs_equal_lines_in_order():
    rnd = random.Random(9)
    for _ in range(200):
        a, b = ([rnd.randrange(9) for _ in range(rnd.randrange(12))] for _ in range(2))
        pairs = line_dedup.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_alignment_pairs_repeated_lines():
    assert line_dedup.align([7, 1, 2, 1, 2, 8], [5, 1, 2, 1, 2, 6]) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_repeated_and_moved_passages_go():
    """Lines 1 and 2 tell of an overlap; the short line 9 goes only beside one of them."""
    telling = {1, 2}
    assert line_dedup.common_lines([7, 1, 9, 8, 1, 9, 6, 9, 5], [3, 1, 9, 4], telling) == [1, 2, 4, 5]
    assert line_dedup.common_lines([7, 1, 8], [3, 1, 4, 1, 5], telling) == [1]
    assert line_dedup.common_lines([7, 2, 8, 1, 6], [3, 1, 4, 2, 5], telling) == [1, 3]


def test_decontamination_finds_items(spark):
    rnd = random.Random(3)
    items = [(i, sentence(rnd, rnd.randint(20, 60))) for i in range(20)]
    rows = [(i, f"{sentence(rnd, 30)} {items[i][1].upper()}, {sentence(rnd, 30)}") for i in range(10)]
    near = items[11][1].split()
    rows += [(50, " ".join(near[:-1] + ["other"])), (60, sentence(rnd, 300)), (61, None), (62, ""),
             (63, " ".join(items[12][1].split()[:9]))]
    bench = spark.createDataFrame([*items, (90, None), (91, "two words")], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, bench).collect()}
    assert found == {(i, i) for i in range(10)} | {(50, 11)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, bench).collect()} == {60, 61, 62, 63}


def test_toxicity_catches_unseen_misspellings():
    """Made-up insults stand for toxic words; misspelt ones never occur in training."""
    rnd = random.Random(2)
    def text(toxic, words):
        return " ".join([*sentence(rnd, 40).split(), *rnd.choices(words, k=3 * toxic)])
    labels = [i % 2 for i in range(400)]
    model = toxicity.train([text(y, ["snorgle", "wuzzlump"]) for y in labels], labels)
    bad = [model.score(text(1, ["snorgles", "wuzzlumpp"])) for _ in range(50)]
    good = [model.score(text(0, [])) for _ in range(50)]
    assert sum(s >= 0.5 for s in bad) >= 45 and sum(s >= 0.5 for s in good) <= 5
    assert 0 <= model.score(None) <= 1 and 0 <= model.score("x " * 600_000) <= 1


def test_licenses_are_named_and_confirmed(spark):
    rnd = random.Random(1)
    rows = [(i, f"{sentence(rnd, 20)}\n{sentence(rnd, 9)}") for i in range(60)]
    rows += [(100, "intro\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."),
             (102, "You need a license to drive a bus."), (103, None), (104, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = licenses.find_licenses(docs, licenses.train(docs)).where("confirmed").collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(100, 2, "mit"), (101, 1, "apache-2.0")]


def test_licenses_without_licence_words_and_over_several_lines(spark):
    """Made-up texts around usual notices: short forms, other languages and a notice wrapped as in a source file."""
    rnd = random.Random(5)
    rows = [(i, f"{sentence(rnd, 20)}\n{sentence(rnd, 9)}") for i in range(60)]
    notices = {100: ("gpl", "Distributed under GPLv3."), 101: ("cc-by", "CC BY 4.0"), 102: ("apache-2.0", "Apache-2.0"),
               103: ("proprietary", "Tous droits réservés."), 104: ("mit", "Veröffentlicht unter der MIT-Lizenz."),
               105: ("gpl", "Este programa es software libre, distribuido bajo la Licencia Pública General de GNU."),
               106: ("bsd", " * Redistribution and use in source and binary forms, with or without\n * modification, are "
                            "permitted provided that the following conditions\n * are met:")}
    rows += [(i, f"{sentence(rnd, 12)}\n{text}\n\n{sentence(rnd, 12)}") for i, (_, text) in notices.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = licenses.find_licenses(docs, licenses.train(docs)).where("confirmed").collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(i, 2, f) for i, (f, _) in notices.items()]


def test_derived_records_link_to_their_source(spark, scratch):
    page = "<html lang='en'><title>A &amp; B</title><script>no</script><p>One<br>two <a href='/x'>é</a></p></html>"
    pages = spark.createDataFrame([(1, "http://a/", page), (2, None, None)], "page_id long, url string, html string")
    sources = derivatives.page_responses(pages, "2025-01-01T00:00:00Z")
    records = derivatives.build_derivatives(sources, "page_id")
    rows = {(r.page_id, r.record_type): r for r in records.collect()}
    assert len(rows) == 4 and rows[1, "conversion"].block == "A & B\nOne\ntwo é"
    assert "title: A & B\r\n" in rows[1, "metadata"].block and "outlink: /x\r\n" in rows[1, "metadata"].block
    assert {r.refers_to for k, r in rows.items() if k[0] == 1} == {sources.where("page_id = 1").first().record_id}
    for r in rows.values():
        head, _, body = r.record.partition("\r\n\r\n")
        size = int(re.search(r"Content-Length: (\d+)", head)[1])
        assert body.encode()[:size].decode() == r.block and body[len(r.block):] == "\r\n"
    derivatives.write_archive(records, f"{scratch}/warc")
    assert spark.read.text(f"{scratch}/warc").where("value = 'WARC/1.1'").count() == 4


def test_other_licences_and_denials_are_not_taken_for_a_known_one(spark):
    notices = {
        "Licensed under the GNU Lesser General Public License, version 3.": "lgpl",
        "This work is licensed under the GNU Affero General Public License, version 3.": "agpl",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "Licensed under the Mozilla Public License, Version 2.0.": "mpl-2.0",
        "This project is not licensed under the terms of the MIT license.": None,
        "This project is licensed under the terms of the MIT license.": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    }
    rnd = random.Random(6)
    docs = spark.createDataFrame([*enumerate(notices), *[(i, sentence(rnd, 30)) for i in range(50, 90)]], SCHEMA)
    found = licenses.find_licenses(docs, licenses.train(docs)).where("confirmed").collect()
    assert {r.doc_id: r.family for r in found} == {i: f for i, f in enumerate(notices.values()) if f}


def test_licence_classifier_learns_from_every_document(spark):
    """A made-up sentence with words of a licence, which only the last of many documents have, is no notice."""
    rnd = random.Random(9)
    rows = [(i, sentence(rnd, 12)) for i in range(2500)]
    told = "the gnu general public zoo is free to redistribute under terms published by the foundation"
    rows += [(i, f"{sentence(rnd, 2)} {told}") for i in range(5000, 5300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = licenses.find_licenses(docs, licenses.train(docs))
    assert found.where("family <> 'unknown'").count() <= 0.005 * len(rows)  # the false alarms that training allows
