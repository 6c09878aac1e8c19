"""Calibrated scores against a plain fit of a rising step function."""

import numpy as np

from lapselab.plans import predictions
from lapselab.session import new_workspace


def rising_fit(scores, labels):
    """Distinct scores and their fitted values: neighbours out of order are pooled until none is left."""
    x = sorted(set(scores))
    pools = [[labels[scores == v].mean(), int((scores == v).sum()), 1] for v in x]
    i = 0
    while i < len(pools) - 1:
        (a, n, k), (b, m, j) = pools[i], pools[i + 1]
        if a > b:
            pools[i : i + 2] = [[(a * n + b * m) / (n + m), n + m, k + j]]
            i = max(i - 1, 0)
        else:
            i += 1
    return x, np.repeat([p[0] for p in pools], [p[2] for p in pools])


def test_calibrated_scores_rise_and_match_observed_churn(spark):
    random = np.random.default_rng(4)
    scores = random.integers(0, 40, 600) / 40
    labels = (random.random(600) < scores**2).astype(int)
    rows = [("a", s, y) for s, y in zip(scores.tolist(), labels.tolist())] + [("a", float("nan"), 1)]
    outcomes = spark.createDataFrame(rows, "target string, score double, label int")
    asked = [*np.linspace(-0.1, 1.1, 60).tolist(), None, float("nan")]
    asked = spark.createDataFrame([(i, t, s) for t in ("a", "unseen") for i, s in enumerate(asked)], "i int, target string, score double")
    found = predictions.calibrate(asked, outcomes, new_workspace(spark, "calibration-test")).collect()
    assert len(found) == 124
    x, fitted = rising_fit(scores, labels)
    for r in found:
        if r.target == "unseen" or r.score is None or r.score != r.score:
            assert r.calibrated is None
        else:
            assert abs(r.calibrated - np.interp(r.score, x, fitted)) < 1e-9
