"""Hidden parts of made-up pages, against one regular expression, and in time that grows with the page."""

import random
import re
import time

from wardlens.llm import derivatives

PARTS = ["<!--", "-->", "<script>", "</script >", "<STYLE a>", "</style>", "<template", "</template>", "a", " ", "<b>", ">"]


def test_hidden_parts_are_those_of_the_plain_pattern():
    plain = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
    rng = random.Random(1)
    for _ in range(3000):
        page = "".join(rng.choices(PARTS, k=rng.randrange(14)))
        assert derivatives.without_hidden(page) == plain.sub(" ", page), page


def test_unclosed_parts_take_no_more_time_than_others():
    began = time.perf_counter()
    for piece in ("<!-- x ", "<script> x ", "<p x ", "<style <!-- "):
        assert derivatives.plain_text("<p>seen</p>" + piece * 100_000).startswith("seen")
    assert time.perf_counter() - began < 20
