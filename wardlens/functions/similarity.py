"""Match texts with a list of names on executors: names inside a text, and close spellings.

The portal's cut-offs (0.82 for areas, 0.4 for categories) are defined on the
Ratcliff-Obershelp ratio of Python's difflib, which is not an edit distance, so
the built-in ``levenshtein`` would change what they mean. Rows arrive in Arrow
batches. Lists of any length work: a name is looked up by its text, and the ratio
is computed only for names that share enough characters with the text.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MATCH = T.StructType([T.StructField("value", T.StringType()), T.StructField("token", T.StringType())])


def longest_contained(text: Column, entries: list[tuple[str, str]]) -> Column:
    """The value of the longest of ``entries`` (name, value) that occurs in ``text``, else null.

    Entries of equal length rank by their order in the list; a name without characters is never found."""
    rank = {}
    for i, (name, value) in enumerate(entries):
        rank.setdefault(name, (i, value))
    lengths = sorted({len(name) for name in rank} - {0}, reverse=True)

    def find(s: str) -> str | None:
        for n in lengths:
            hits = [rank[part] for part in {s[i:i + n] for i in range(len(s) - n + 1)} if part in rank]
            if hits:
                return min(hits)[1]
        return None

    @F.pandas_udf(T.StringType())
    def search(batch: pd.Series) -> pd.Series:
        return batch.map(find, na_action="ignore")

    return search(text)


class CloseNames:
    """Finds the name that is most similar to a text, as ``difflib.get_close_matches`` does for one result."""

    #: Characters are counted in this many groups; sharing a group only lets a name through to the exact comparison.
    GROUPS = 64

    def __init__(self, names: list[str], cutoff: float) -> None:
        self.names, self.cutoff = names, cutoff
        self.counts = np.stack([self._count(n) for n in names]) if names else np.zeros((0, self.GROUPS), np.int16)
        self.sizes = np.array([len(n) for n in names], np.int64)
        self.known: dict[str, str | None] = {}

    def _count(self, text: str) -> np.ndarray:
        return np.bincount([ord(c) % self.GROUPS for c in text] or [0], [1] * len(text) or [0], self.GROUPS).astype(np.int16)

    def best(self, text: str) -> str | None:
        if text not in self.known:
            shared = np.minimum(self.counts, self._count(text)).sum(1)
            near = np.flatnonzero(2.0 * shared >= self.cutoff * (self.sizes + len(text)) - 1e-9)
            matcher = SequenceMatcher()
            matcher.set_seq2(text)
            found = []
            for i in near:
                matcher.set_seq1(self.names[i])
                found.append((matcher.ratio(), self.names[i]))
            self.known[text] = max((f for f in found if f[0] >= self.cutoff), default=(0, None))[1]
        return self.known[text]


def first_close_token(tokens: Column, candidates: list[str], cutoff: float, min_len: int = 4) -> Column:
    """For the first token (of ``min_len``+ characters) with a candidate at ratio >= ``cutoff``, the best
    candidate (ties to the later in sort order) and the token. Candidates are compared lower-cased and the
    original spelling of the last candidate with that lower-case form is returned."""
    spelling = {c.lower(): c for c in candidates}

    @F.pandas_udf(MATCH)
    def match(batch: pd.Series) -> pd.DataFrame:
        names = CloseNames(list(spelling), cutoff)
        rows = []
        for tokens in batch:
            hits = ((names.best(t), t) for t in (tokens if tokens is not None else []) if len(t) >= min_len)
            name, token = next((h for h in hits if h[0] is not None), (None, None))
            rows.append((spelling.get(name), token))
        return pd.DataFrame(rows, columns=["value", "token"])

    return match(tokens)


def closest(text: Column, candidates: list[str], cutoff: float) -> Column:
    """The candidate most similar to ``text`` at ratio >= ``cutoff`` (ties to the later in sort order), else null."""
    @F.pandas_udf(T.StringType())
    def best(batch: pd.Series) -> pd.Series:
        names = CloseNames(candidates, cutoff)
        return batch.map(names.best, na_action="ignore")

    return best(text)
