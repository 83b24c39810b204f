"""Message taggers over whole message tables, against plain one-message-at-a-time statements."""

import datetime as dt
import random
from difflib import get_close_matches

import pytest

from wardlens.functions.similarity import CloseNames
from wardlens.plans import chat
from wardlens.sources.tables import read_table

AS_OF = dt.datetime(2025, 3, 1, 15, 0)


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.message_id: r.text for r in read_table(spark, folder, "chat_messages").collect()}


# Made-up areas, aliases and categories for the tests.
AREAS = ["NORTHGATE", "Northgate", "Old Town", "Town", "Harbour"]
ALIASES = [("the docks", "Harbour"), ("docks", "Town"), ("nowhere", "Atlantis")]
CLASSES = ["Arson", "Burglary (Residential)", "Robbery", "Shoplifting - Petty", "Vandalism"]


def messages(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")


def test_sanitize_text_matches_plain_statement(spark, folder, texts):
    from tests.replay import sanitize

    got = {r.message_id: r.clean_text for r in chat.sanitize_text_job(spark, folder).collect()}
    for mid, t in texts.items():
        assert got[mid] == sanitize(t, 200), t
    # Made-up markup for the test.
    df = spark.createDataFrame([(1, "<script>alert(1)</script> Central"), (2, None)], "message_id long, text string")
    from wardlens.functions.text import sanitize_text
    out = {r.message_id: r.c for r in df.select("message_id", sanitize_text("text").alias("c")).collect()}
    assert out == {1: "alert(1) Central", 2: ""}


def test_closest_name_is_that_of_difflib():
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdeé ", k=rng.randint(1, 9))) for _ in range(300)]
    for cutoff in (0.4, 0.82):
        close = CloseNames(names, cutoff)
        for _ in range(300):
            word = "".join(rng.choices("abcdefé ", k=rng.randint(0, 9)))
            assert close.best(word) == next(iter(get_close_matches(word, names, 1, cutoff)), None), word
