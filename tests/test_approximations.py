"""Approximate queries stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from lapselab.plans import predictions, profiles, quality


def test_active_customer_estimate_within_five_percent(spark, sf01):
    exact = {(r.period, r.family): r.customers for r in quality.active_policies_by_month(spark, sf01).collect()}
    approx = {(r.period, r.family): r.customers_estimate for r in quality.approx_active_customers(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_score_quantiles_within_one_percent_rank(spark, sf01):
    scores = predictions.dedupe_scores(spark.read.parquet(f"{sf01}/prior_scores.parquet")).where(F.col("score").isNotNull())
    groups = {}
    for r in scores.select("target", "event_date", "score").collect():
        groups.setdefault((r.target, r.event_date), []).append(r.score)
    for r in predictions.approx_score_quantiles(spark, sf01).collect():
        values = sorted(groups[(r.target, r.event_date)])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target_rank) for k in ranks) <= 0.01 * n


def test_approx_profile_within_bounds(spark, sf01):
    exact = {r.column: r for r in profiles.profile_columns(spark, sf01).collect()}
    approx = {r.column: r for r in profiles.approx_profile_columns(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        assert (a.rows, a.missing, a.zeros, a.min, a.max) == (e.rows, e.missing, e.zeros, e.min, e.max)
        assert abs(a.distinct - e.distinct) <= 0.05 * e.distinct


def test_approx_quartiles_are_values_within_one_percent_rank(spark, sf01):
    from lapselab.plans.features import FeatureStore
    from lapselab.sources.schemas import NUMERIC_FEATURES

    approx = {r.column: r for r in profiles.approx_profile_columns(spark, sf01).collect()}
    rows = FeatureStore(spark, sf01).cohort().select(*NUMERIC_FEATURES).collect()
    for c in NUMERIC_FEATURES:
        values = sorted(v for v in (r[c] for r in rows) if v is not None and v == v)
        n = len(values)
        for q, got in ((0.25, approx[c].p25), (0.5, approx[c].p50), (0.75, approx[c].p75)):
            if n == 0:
                assert got is None
                continue
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
