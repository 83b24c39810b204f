"""Severity weight of an incident category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword weights, searched as substrings of the lower-cased category; the largest found wins.
SEVERITY_WEIGHTS = (
    ("theft", 0.35), ("stolen", 0.35), ("shoplifting", 0.4), ("vandalism", 0.45), ("burglary", 0.5),
    ("fraud", 0.55), ("harassment", 0.6), ("stalking", 0.65), ("narcotic", 0.7), ("assault", 0.75),
    ("battery", 0.75), ("arson", 0.8), ("robbery", 0.85), ("weapon", 0.9), ("rape", 0.95),
    ("kidnap", 0.95), ("homicide", 1.0), ("murder", 1.0),
)
DEFAULT_SEVERITY = 0.5


def severity(category: Column | str, weights=SEVERITY_WEIGHTS, default: float = DEFAULT_SEVERITY) -> Column:
    """Largest weight among keywords found in the lower-cased category; ``default`` when none is."""
    text = F.lower(F.coalesce(F.col(category) if isinstance(category, str) else category, F.lit("")))
    hits = [F.when(text.contains(k), F.lit(float(w))) for k, w in weights]
    best = reduce(lambda a, b: F.greatest(a, b), hits) if len(hits) > 1 else hits[0]
    return F.coalesce(best, F.lit(float(default)))
