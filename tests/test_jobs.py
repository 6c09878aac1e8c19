"""Upkeep jobs, intake and models over the sf0.01 tables."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lapselab.ml.training import FEATURES_COL
from lapselab.plans import labels, modeling, scoring
from lapselab.plans.features import FeatureStore
from lapselab.sources.schemas import ALL_FEATURES
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def ctx(spark, sf01):
    return modeling.training_context(spark, sf01)


def test_training_sets_hold_one_target(ctx):
    for t in ctx.cfg.targets:
        rows = ctx.training_set(t)
        assert rows.where(F.col("target").isNull()).count() == 0
        assert rows.columns[:5] == ["split", "target", "event_date", "customer_id", "policy_id"]
        assert rows.columns[5:] == list(ALL_FEATURES)


def test_network_model_beats_chance_on_test(spark, sf01, ctx):
    from lapselab.operators.metrics import grouped_auc

    model = ctx.model("churn_network")
    test = ctx.training_set("churn_network").where(F.col("split") == "TEST")
    scored = model.score(test, keep=["target"]).withColumn("g", F.lit(1))
    auc = grouped_auc(scored, ["g"], "target", "score").first().auc
    assert auc is not None and auc >= 0.6


def test_scores_are_probabilities_and_reload_identically(spark, sf01):
    out = scoring.model_roundtrip(spark, sf01).collect()
    assert out
    assert all(0.0 <= r.score_before <= 1.0 and r.score_before == r.score_after for r in out)


def test_record_scores_repeat_for_retries(spark, sf01):
    scores = scoring.record_scoring(spark, sf01)
    reqs = spark.read.parquet(f"{sf01}/scoring_requests.parquet").select("message_id", "request_id", "payload")
    joined = scores.join(reqs, "message_id")
    spread = joined.groupBy("payload", "record_index").agg((F.max("score") - F.min("score")).alias("d"))
    assert spread.where(F.col("d") > 0).count() == 0


def test_shortened_model_equals_the_margin_of_its_trees(ctx):
    model = ctx.model("churn_network")
    valid = ctx.training_set("churn_network").where(F.col("split") == "VALIDATE").limit(20)
    assembled = PipelineModel(stages=model.pipeline.stages[:-1]).transform(valid).select("policy_id", "event_date", FEATURES_COL)
    vectors = {(r.policy_id, r.event_date): r[FEATURES_COL] for r in assembled.collect()}
    trees, weights = model.trees.trees, model.trees.treeWeights
    for rounds in (7, 50, len(trees)):
        for r in model.after_rounds(rounds).score(valid, keep=["policy_id", "event_date"]).collect():
            vector = vectors[r.policy_id, r.event_date]
            margin = sum(w * t.predict(vector) for w, t in zip(weights[:rounds], trees[:rounds]))
            assert r.score == pytest.approx(1 / (1 + math.exp(-2 * margin)), abs=1e-9)


def test_a_target_without_rows_has_no_auc(spark):
    scored = spark.createDataFrame([("a", 50, 1, 0.9), ("a", 50, 0, 0.1)], "target_name string, round int, target int, score double")
    found = modeling.auc_of_each(scored, [("a", 50), ("b", 50)]).collect()
    assert sorted((r.target_name, r["rows"], r.validate_auc) for r in found) == [("a", 2, 1.0), ("b", 0, None)]


def test_score_by_product_keeps_pattern_and_raw_features(spark, sf01):
    scored = {(r.customer_id, r.policy_id, r.family): r for r in scoring.score_by_product(spark, sf01).collect()}
    from lapselab.plans import features as feature_jobs

    raw = {(r.customer_id, r.policy_id, r.family): r for r in feature_jobs.scoring_features(spark, sf01).collect()}
    assert scored.keys() == raw.keys()
    for k, r in raw.items():
        s = scored[k]
        for t in ("churn_essential", "churn_network", "churn_fullcare", "churn_priority"):
            if r[t] is None:
                assert s[t] is None
            elif r[t] == 1:
                assert 0.0 <= s[t] <= 1.0
            else:
                assert s[t] == r[t]
        assert s.str_features == r.str_features
        assert {n: (v if v == v else "NaN") for n, v in s.num_features.items()} == {
            n: (v if v == v else "NaN") for n, v in r.num_features.items()
        }


def test_training_sets_carry_features_unchanged(spark, sf01, ctx):
    stacked = modeling.training_set_export(spark, sf01)
    labelled = ctx.labelled
    one = stacked.where(F.col("target_name") == "churn_network").select(
        "event_date", "customer_id", "policy_id", F.col("num_features")["amount_usd_billed"].alias("v"),
        F.col("str_features")["district"].alias("d"),
    )
    base = labelled.where(F.col("churn_network").isNotNull()).select(
        "event_date", "customer_id", "policy_id", F.col("amount_usd_billed").alias("v"), F.col("district").alias("d")
    )
    assert_same_rows(one.collect(), base.collect())
    assert stacked.groupBy("target_name").count().count() == 4


def test_feature_importance_laws(spark, sf01):
    rows = modeling.feature_importance(spark, sf01).collect()
    by_target = {}
    for r in rows:
        by_target.setdefault(r.target_name, []).append(r)
    assert len(by_target) == 4
    for t, rs in by_target.items():
        assert sorted(r.feature for r in rs) == sorted(ALL_FEATURES)
        assert all(r.gain_share >= 0 for r in rs)
        assert sum(r.gain_share for r in rs) == pytest.approx(1.0)
        order = sorted(rs, key=lambda r: r.rank)
        assert [r.rank for r in order] == list(range(1, 78))
        for a, b in zip(order, order[1:]):
            assert a.gain_share > b.gain_share or (
                a.gain_share == b.gain_share and ALL_FEATURES.index(a.feature) < ALL_FEATURES.index(b.feature)
            )


def test_training_job_counts_follow_the_split(spark, sf01):
    metrics_rows = {r.target: r for r in scoring.training_job(spark, sf01).collect()}
    counts = {(r.target, r.split): r.rows for r in labels.split_counts(spark, sf01).collect()}
    for t, r in metrics_rows.items():
        assert (r.n_train, r.n_validate, r.n_test) == (
            counts.get((t, "TRAIN"), 0), counts.get((t, "VALIDATE"), 0), counts.get((t, "TEST"), 0)
        )
        assert r.test_auc is None or 0.0 <= r.test_auc <= 1.0
        assert (r.model_version, r.cutoff) == ("0.1.0", 0.5)
