"""Login sessions against a request-by-request search, and spikes at the edge of their bound."""

import datetime as dt

import pytest

from wardlens.operators import monitoring


def test_a_month_exactly_at_the_bound_is_no_spike(spark):
    """Made-up counts: 12 equal months have no deviation; 6 months of 2 and 6 of 4 have mean 3 and deviation 1."""
    def months(area, counts):
        return [(area, "Theft", dt.datetime(2020 + i // 12, i % 12 + 1, 3)) for i, n in enumerate(counts) for _ in range(n)]

    rows = months("flat", [5] * 13) + months("rises", [5] * 12 + [6]) + months("edge", [2, 4] * 6 + [6])
    rows += months("above", [2, 4] * 6 + [7]) + months("new", [0] * 12 + [5]) + months("few", [0] * 12 + [4])
    clean = spark.createDataFrame(rows, "area string, category string, incident_ts timestamp")
    got = {r.area: (r.month, r.incident_count, r.mean_before, r.sd_before)
           for r in monitoring.incident_spikes(clean).collect()}
    month = dt.date(2021, 1, 1)
    assert got == {"rises": (month, 6, 5.0, 0.0), "above": (month, 7, 3.0, 1.0), "new": (month, 5, 0.0, 0.0)}
