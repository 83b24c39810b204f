"""Reply trees against a recursive walk, and formatted conversations against what went in. All turns are made up."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from wardlens.llm import chat

SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double, branch string"


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a\nb", "<|im_end|>"]),
                          st.text(alphabet="<|im_start>end\n aé😀", max_size=40))))
def test_everything_can_be_read_back(turns):
    formatted, mask = chat.write_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]


def paths_of(rows):
    """Root-to-leaf paths of one conversation, best mean score first, then the earlier end."""
    place = {r[1]: i for i, r in enumerate(rows)}
    up = {r[1]: r[2] if r[2] in place and place[r[2]] < place[r[1]] else None for r in rows}
    out = []
    for r in rows:
        if r[1] not in up.values():
            path, at = [], r[1]
            while at is not None:
                path.insert(0, rows[place[at]])
                at = up[at]
            out.append((-sum(p[5] or 0 for p in path) / len(path), place[r[1]],
                        [(p[3] or "", p[4] or "") for p in path]))
    return [p for _, _, p in sorted(out)]


def test_branches_are_those_of_a_recursive_walk(spark):
    rng, trees = random.Random(8), {}
    for conv in range(30):
        rows = []
        for i in range(rng.randrange(1, 25)):
            parent = rng.choice([None, 10 * i, 999, *[r[1] for r in rows[-3:]] * 4]) if rows else None
            rows.append((conv, 10 * i, parent, rng.choice(["user", "assistant", None]), rng.choice([f"t{i}", None, ""]),
                         rng.choice([None, 1.0, 2.0, 8.0]), "x"))
        trees[conv] = rows
    table = spark.createDataFrame([r for rows in trees.values() for r in rows], SCHEMA).repartition(3)
    got = {}
    for r in chat.format_conversations(table, branches=3).collect():
        got.setdefault(r.conv_id, {})[r.branch] = chat.read_turns(r.text)
    assert got == {c: dict(enumerate(paths_of(rows)[:3], 1)) for c, rows in trees.items()}


def test_dialogues_keep_every_row_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, None, "system", None),
            (2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (2, 1, "assistant", "é😀" * 5000),
            (None, 0, "user", "")]
    rows += [(3, i, "assistant" if i % 2 else "user", f"{i} ") for i in range(300)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.audit(chat.format_conversations(chat.as_replies(table))).collect()}
    assert {c: r.n_turns for c, r in got.items()} == {1: 4, 2: 2, 3: 300}
    want = {1: [("system", ""), ("user", "a"), ("assistant", "b"), ("assistant", "b")], 2: [r[2:] for r in rows[4:6]],
            3: [r[2:] for r in rows[7:]]}
    for conv, turns in want.items():
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (
            len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat.format_conversations(chat.as_replies(table.where("turn > 999"))).count() == 0
