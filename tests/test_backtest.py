"""The yearly backtest and the candidate search on small made-up incidents."""

import datetime as dt
import random

from wardlens.operators import backtest, models
from wardlens.schemas import CLEAN_INCIDENTS

SMALL = models.Candidate("gradient_boosting", (("trees", 5), ("depth", 4), ("rate", 0.1)))


def incidents(years, seed=1):
    """One area is busy at the same hour every week, the other is quiet at random times."""
    rng, rows = random.Random(seed), []
    for year in years:
        for i in range(120):
            busy = i % 2 == 0
            day = dt.datetime.fromisocalendar(year, 2, 1) + dt.timedelta(weeks=i % 8 if busy else 0, days=0 if busy else rng.randrange(300))
            hour = 20 if busy else rng.randrange(24)
            rows.append((year * 1000 + i, day, f"{hour}00", "Busy" if busy else "Quiet", "Theft", "U", "Street", "Low", year,
                         day.month, hour, day.weekday()))
    return rows


def test_each_year_is_scored_by_the_years_before(spark):
    rows = incidents([2020, 2021, 2022])
    clean = spark.createDataFrame(rows, CLEAN_INCIDENTS).checkpoint()
    gazetteer = spark.createDataFrame([("Busy", 1.0, 2.0)], "area string, lat double, lng double")
    got = {r.test_year: r for r in backtest.yearly_backtest(clean, gazetteer, SMALL).collect()}
    assert {y: (r.n_train, r.n_test) for y, r in got.items()} == {2021: (120, 120), 2022: (240, 120)}
    for r in got.values():
        assert 0 < r.train_share < 1 and r.roc_auc > 0.6 and all(
            0 <= x <= 1 for x in (r.accuracy, r.precision, r.recall, r.f1))
    # Other rows in later years change nothing.
    changed = spark.createDataFrame([r for r in rows if r[8] < 2022] + incidents([2022, 2023], 9), CLEAN_INCIDENTS)
    again = {r.test_year: r for r in backtest.yearly_backtest(changed.repartition(5).checkpoint(), gazetteer, SMALL).collect()}
    assert again[2021] == got[2021]


def test_a_year_after_one_class_is_not_fitted(spark):
    # Every slot of the first year is equally dense, so all its rows have label 1.
    rows = [(i, dt.datetime(year, 1 + i % 9, 3), "100", "A", "Theft", "U", "Street", "Low", year, 1 + i % 9, 1, i % 7)
            for year in (2020, 2021) for i in range(63)]
    clean = spark.createDataFrame(rows, CLEAN_INCIDENTS).checkpoint()
    gazetteer = spark.createDataFrame([], "area string, lat double, lng double")
    (row,) = backtest.yearly_backtest(clean, gazetteer, SMALL).collect()
    assert row.train_share == 1.0 and row.roc_auc is row.f1 is row.accuracy is None
    assert backtest.yearly_backtest(clean.where("year = 2020"), gazetteer, SMALL).count() == 0


def ranked(spark, label):
    """120 rows in time order whose features tell the label."""
    rows = spark.createDataFrame([(i, int(label(i))) for i in range(120)], "rank bigint, label int")
    return rows.select("*", *[(rows["label"] * 1.0).alias(name) for name in models.FEATURES])
