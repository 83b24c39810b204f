"""Fingerprints follow their definition, and groups are those that comparing all pairs gives."""

import random

import xxhash

from wardlens.llm.near_duplicates import keep_first_of_groups, links, near_duplicate_groups

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    tokens = [w for w in lower.split(" ") if w]
    shingles = [" ".join(tokens[i:i + 3]) for i in range(len(tokens) - 2)] or [" ".join(tokens)] * bool(tokens)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(pairs):
    """Smallest member per item, from all pairs within two bits."""
    home = {i: i for i, _ in pairs}

    def top(i):
        while home[i] != i:
            i = home[i]
        return i

    for i, a in pairs:
        for j, b in pairs:
            if bin(a ^ b).count("1") <= 2:
                x, y = sorted((top(i), top(j)))
                home[y] = x
    return {i: top(i) for i in home}


def test_groups_match_all_pairs(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "ÀB", "Upper", "nb sp", "ls x"]
    base = [rnd.choices(words, k=rnd.randint(40, 400)) for _ in range(25)]
    rows = []
    for i in range(200):
        text = list(rnd.choice(base))
        for _ in range(rnd.choice([0, 0, 1, 2, 4])):
            text[rnd.randrange(len(text))] = rnd.choice(words)
        rows.append((i, rnd.choice([" ", "\n", " \t"]).join(text)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, "one two"), (904, "ONE  two"), (905, "x " * 30000)]
    expected = {i: plain_fingerprint(t) for i, t in rows}
    home = grouped(list(expected.items()))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id, len(r.fingerprint)) for r in
           near_duplicate_groups(docs).collect()}
    assert got == {i: (expected[i], home[i], 16) for i in expected}
    kept = {r.doc_id for r in keep_first_of_groups(docs).collect()}
    assert kept == set(home.values())


def test_crowded_variants_give_the_same_groups(spark):
    """Random patterns around a few centres, compared with and without the way for crowds."""
    rnd = random.Random(8)
    centres = [rnd.getrandbits(64) for _ in range(4)]
    prints = {c ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) ^ (rnd.getrandbits(1) << rnd.randrange(64))
              for c in centres for _ in range(60)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    df = spark.createDataFrame([(s,) for s in signed], "fp long")
    expected = grouped([(p, p) for p in prints])
    for crowd in (1, 8, 1000):
        pairs = [(signed[r.a], signed[r.b]) for r in links(df, crowd).collect()]
        assert all(bin(a ^ b).count("1") <= 2 for a, b in pairs)
        home = {p: p for p in prints}
        for _ in range(len(prints)):
            before = dict(home)
            for a, b in pairs:
                home[a] = home[b] = min(home[a], home[b])
            if home == before:
                break
        assert home == expected


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
