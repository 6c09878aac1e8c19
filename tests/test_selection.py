"""Reasons of scores, groups of policies and the choice between models."""

import math
from dataclasses import replace

import numpy as np
import pytest

from lapselab.config import DEFAULT
from lapselab.ml.reasons import LEAF, TreeNodes, explained
from lapselab.operators.grouping import linked_groups
from lapselab.plans import selection
from lapselab.plans.modeling import Training
from lapselab.plans.scoring import model_rows
from lapselab.session import new_workspace
from lapselab.sinks.models import ModelRegistry

QUICK = replace(DEFAULT, gbt={**DEFAULT.gbt, "maxIter": 3, "minInstancesPerNode": 2})


@pytest.fixture(scope="module")
def quick(spark, sf001):
    """Training sets of the tables, with models of three trees."""
    return Training(spark, sf001, QUICK)


def test_credits_follow_the_path_of_each_row():
    """A made-up tree: slot 1 at 5.0, then categories {0, 2} of slot 0 on the left side."""
    tree = TreeNodes(
        roots=np.array([0]), feature=np.array([1, 0, LEAF, LEAF, LEAF]), threshold=np.array([5.0, 0, 0, 0, 0]),
        left=np.array([1, 3, 2, 3, 4]), right=np.array([2, 4, 2, 3, 4]), value=np.array([0.5, 0.2, 1.0, 0.1, 0.6]),
        goes_left={1: np.array([0.0, 2.0])}, depth=2,
    )
    found = tree.credits(np.array([[2.0, 5.0], [1.0, -1.0], [0.0, 5.1]]))
    assert tree.base == 0.5
    assert np.allclose(found, [[-0.1, -0.3], [0.4, -0.3], [0.0, 0.5]])


def test_reasons_add_up_to_the_score(quick):
    rows = quick.training_set("churn_network")
    model = quick.model("churn_network")
    found = explained(model, model_rows(rows), ["customer_id", "policy_id", "event_date"]).collect()
    assert len(found) == rows.count() > 0
    for r in found:
        assert len(r.contributions) == 77
        assert r.base + sum(r.contributions.values()) == pytest.approx(math.log(r.score / (1 - r.score)), abs=1e-6)
        raising = sorted((n for n, v in r.contributions.items() if v > 0), key=lambda n: -r.contributions[n])
        assert [r.contributions[n] for n in r.reasons] == [r.contributions[n] for n in raising[:3]]
    assert any(r.reasons for r in found)


def test_long_chains_form_one_group(spark):
    """Made-up policies: a chain of 60 through shared customers, one of a shared customer only, one without."""
    chain = [(f"p{i:02}", f"c{j}") for i in range(60) for j in ((i * 7) % 60, (i * 7 + 7) % 60)]
    rows = [*chain, ("x2", "d"), ("x1", "d"), ("y", None), ("z", None), ("y", None)]
    found = linked_groups(spark.createDataFrame(rows, "policy_id string, customer_id string"), "policy_id", "customer_id")
    groups = {r.policy_id: r.group_id for r in found.collect()}
    assert groups == {**{f"p{i:02}": "p00" for i in range(60)}, "x1": "x1", "x2": "x1", "y": "y", "z": "z"}
    assert found.count() == len(groups)


def test_only_better_models_are_promoted(spark, sf001, quick):
    base = new_workspace(spark, "promoted-test")
    rows = selection.model_promotion(spark, sf001, base, ctx=quick).collect()
    assert [r.target for r in rows] == quick.cfg.targets
    for r in rows:
        better = None not in (r.current_auc, r.new_auc) and r.new_auc > r.current_auc
        assert (r.promoted, r.published_version) == (better, "0.2.0" if better else "0.1.0")
        assert r.n_train_current <= r.n_train_new
    registry = ModelRegistry(spark, base)
    assert registry.published() == {r.target: r.published_version for r in rows}
    latest = quick.training_set("churn_network").where("event_date >= '2021-01-01' AND event_date < '2021-05-01'")
    in_use = next(r for r in rows if r.target == "churn_network")
    auc = selection.auc_of(registry.load("churn_network"), latest)
    assert auc == (in_use.new_auc if in_use.promoted else in_use.current_auc)
    registry.publish({"churn_network": "0.1.0"})
    assert registry.published()["churn_network"] == "0.1.0"
