"""Trial fits on small made-up samples: known splits, unseen rows and single-class folds."""

import numpy as np
import pytest

from wardlens.operators import models


@pytest.mark.parametrize("candidate", [
    models.Candidate("random_forest", (("trees", 15), ("depth", 6), ("min_split", 10))),
    models.Candidate("randomised_trees", (("trees", 15), ("depth", 6))),
    models.Candidate("gradient_boosting", (("trees", 15), ("depth", 3), ("rate", 0.1)))])
def test_each_family_learns_a_rule_of_two_features(candidate):
    features = np.random.default_rng(1).random((2000, 4))
    label = ((features[:, 0] > 0.5) & (features[:, 1] > 0.3)).astype(int)
    assert models.trial_f1(candidate, features, label, 2, 3) > 0.95
    assert models.trial_f1(candidate, features, np.ones(2000, int), 2, 3) == 0.0


def test_search_reports_every_candidate_and_selects_the_first_best(spark):
    rows = [(i, i % 2) for i in range(80)]
    sample = spark.createDataFrame(rows, "rank bigint, label int")
    for name in models.FEATURES:
        sample = sample.withColumn(name, sample["label"] * 1.0)
    few = [models.Candidate("random_forest", (("trees", n), ("depth", 2), ("min_split", 2))) for n in (3, 5)]
    got = models.select_model(sample, few).collect()
    assert [(r.mean_f1, r.selected) for r in got] == [(1.0, True), (1.0, False)]
