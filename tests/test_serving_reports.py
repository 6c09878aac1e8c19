"""Score coverage, due renewals, profile age, skew and pair associations against plain pandas versions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from lapselab.operators import features as feat
from lapselab.operators.pairs import pair_associations
from lapselab.plans import features, labels, modeling, predictions

D = dt.date


def key(*parts):
    return tuple(None if p is None or p != p else p for p in parts)


def test_month_rule_only_spares_renewals(spark, sf01):
    held = {}
    for r in labels.policy_months(spark, sf01).collect():
        held.setdefault(key(r.customer_id, r.policy_id, r.family), set()).add((r.period.year, r.period.month))
    exact = {key(r.event_date, r.customer_id, r.policy_id, r.family): r.churned for r in labels.churn_flags(spark, sf01).collect()}
    rows = labels.label_month_matching(spark, sf01).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert r.churned_exact == exact[key(r.event_date, r.customer_id, r.policy_id, r.family)]
        month = (r.check_date.year, r.check_date.month)
        kept = r.customer_id is not None and month in held[key(r.customer_id, r.policy_id, r.family)]
        assert r.churned_month == (0 if kept else 1) <= r.churned_exact
    assert any(r.churned_month < r.churned_exact for r in rows)


def test_coverage_counts_each_cohort_row_once(spark, sf01):
    scores = predictions.Tables(spark, sf01).prior_scores.collect()
    scored = {key(r.event_date, r.customer_id, r.policy_id, r.target) for r in scores if r.score is not None and r.score == r.score}
    expected = {}
    for month in {r.event_date for r in scores}:
        for r in labels.scoring_cohort(spark, sf01, month).collect():
            n = expected.setdefault((month, r.family), [0, 0])
            n[0] += 1
            n[1] += key(month, r.customer_id, r.policy_id, f"churn_{r.family.lower()}") in scored
    got = {(r.run_month, r.family): [r.cohort, r.scored] for r in predictions.cohort_score_coverage(spark, sf01).collect()}
    assert got == expected


def test_due_renewals_carry_their_current_score(spark, sf01):
    last_month = {key(r.customer_id, r.policy_id, r.family) for r in labels.policy_months(spark, sf01).where("period = '2021-05-01'").collect()}
    current = {key(r.customer_id, r.policy_id, r.target): r for r in predictions.latest_scores(spark, sf01).collect()}
    expected = []
    for r in labels.renewal_calendar(spark, sf01).where("event_date >= '2021-06-01' AND event_date < '2021-09-01'").collect():
        if key(r.customer_id, r.policy_id, r.family) in last_month:
            s = current.get(key(r.customer_id, r.policy_id, f"churn_{r.family.lower()}"))
            known = s is not None and s.score is not None and s.score == s.score
            expected.append((r.customer_id, r.policy_id, r.family, r.event_date, r.policy_year, s and s.event_date, int(s.score > 0.5) if known else None))
    got = [(r.customer_id, r.policy_id, r.family, r.event_date, r.policy_year, r.score_month, r.at_risk)
           for r in predictions.renewals_due(spark, sf01).collect()]
    assert expected and sorted(got, key=str) == sorted(expected, key=str)


def test_profile_age_is_that_of_the_newest_profile(spark, sf01):
    dates = {}
    for r in predictions.Tables(spark, sf01).person_features.select("customer_id", "feature_date").collect():
        dates.setdefault(r.customer_id, []).append(r.feature_date)
    rows = features.feature_staleness_by_customer(spark, sf01).collect()
    calendar = labels.renewal_calendar(spark, sf01).collect()
    assert sorted((r.customer_id, r.event_date) for r in rows) == sorted({(r.customer_id, r.event_date) for r in calendar if r.customer_id})
    for r in rows:
        newest = max((d for d in dates.get(r.customer_id, []) if d <= r.event_date), default=None)
        assert r.profile_date == newest
        assert r.months_old == (newest and (r.event_date.year - newest.year) * 12 + r.event_date.month - newest.month)


def test_known_versions_follow_loads_and_restatements(spark):
    """Made-up feature rows: a late load, a restatement and an older month loaded last."""
    rows = [
        ("a", D(2020, 1, 1), dt.datetime(2020, 1, 5, 4), 1.0),
        ("a", D(2020, 3, 1), dt.datetime(2020, 5, 10, 4), 2.0),
        ("a", D(2020, 3, 1), dt.datetime(2020, 7, 1), 3.0),
        ("a", D(2020, 2, 1), dt.datetime(2020, 8, 1, 1), 9.0),
        ("b", D(2020, 9, 1), dt.datetime(2020, 2, 1, 1), 4.0),
    ]
    raw = spark.createDataFrame(rows, "k string, feature_date date, loaded timestamp_ntz, v double")
    probes = [("a", D(2020, m, 1)) for m in (1, 2, 5, 6, 7, 8, 9)] + [("a", D(2020, 7, 2)), ("b", D(2020, 8, 1)), ("b", D(2020, 9, 1)), (None, D(2020, 9, 1))]
    left = spark.createDataFrame(probes, "k string, t date")
    known = feat.known_versions(raw, ["k"], "loaded", ["v"])
    got = {(r.k, r.t): r.m and r.m.v for r in feat.asof_join(left, known, ["k"], "t", "known_from", ["v"], match_alias="m").collect()}
    for k, t in probes:
        usable = [(d, at, v) for kk, d, at, v in rows if kk == k and d <= t and at < dt.datetime(t.year, t.month, t.day)]
        assert got[k, t] == (max(usable)[2] if usable else None), (k, t)


def test_chosen_features_reject_unknown_names():
    assert feat.chosen_features(["person_features:sex"]) == ["sex"]
    for name in ("person_features:amount_usd_billed", "people:sex", "sex"):
        with pytest.raises(ValueError, match=name.split(":")[-1] if name.startswith("person") else name.split(":")[0]):
            feat.chosen_features([name])


def test_stored_scores_keep_their_rows(spark, sf01):
    few = features.enrich_stored_scores(spark, sf01, ["person_features:avg_income"])
    more = features.enrich_stored_scores(spark, sf01)
    prior = predictions.Tables(spark, sf01).prior_scores
    assert more.select(prior.columns).exceptAll(prior).isEmpty() and more.count() == prior.count()
    assert more.select(few.columns).exceptAll(few).isEmpty()


def test_pair_associations_equal_plain_formulas(spark):
    """Made-up columns with gaps, infinities, a constant and an empty column."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=400) * 1000
    table = pd.DataFrame({"x": x, "y": x * 2 + rng.normal(size=400) * 500, "one": 7.0, "none": np.nan})
    table.loc[::7, "x"] = np.nan
    table.loc[::31, "y"] = np.inf
    table["s"] = rng.choice(["a", "b", "B", None], 400)
    table["t"] = np.where(table["s"] == "a", "u", rng.choice(["u", "v"], 400))
    table["t"] = table["t"].astype(object)
    records = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in table.itertuples(index=False)]
    rows = spark.createDataFrame(records, "x double, y double, one double, none double, s string, t string")
    got = {(r.feature_a, r.feature_b): r for r in pair_associations(rows, ["x", "y", "one", "none"], ["s", "t"]).collect()}
    assert len(got) == 6 + 8 + 2

    clean = table.replace(np.inf, np.nan)
    both = clean[["x", "y"]].dropna()
    assert got["x", "y"].rows == len(both)
    assert got["x", "y"].value == pytest.approx(both["x"].corr(both["y"]))
    assert got["x", "one"].value is None and got["x", "none"].value is None and got["x", "none"].rows == 0

    there = clean[clean["y"].notna()].assign(s=clean["s"].fillna("(null)"))
    means = there.groupby("s")["y"].transform("mean")
    ratio = math.sqrt(((means - there["y"].mean()) ** 2).sum() / ((there["y"] - there["y"].mean()) ** 2).sum())
    assert got["s", "y"].value == pytest.approx(ratio) and got["s", "y"].rows == len(there)
    assert got["s", "one"].value is None

    def entropy(*columns):
        p = table[list(columns)].fillna("(null)").value_counts(normalize=True)
        return -(p * np.log(p)).sum()

    for a, b in (("s", "t"), ("t", "s")):
        assert got[a, b].value == pytest.approx((entropy(a) + entropy(b) - entropy(a, b)) / entropy(b))
        assert got[a, b].rows == 400
    some = pair_associations(rows, ["x", "y", "one", "none"], ["s", "t"], [("y", "x")]).collect()
    assert [(r.feature_a, r.feature_b) for r in some] == [("x", "y")]


def test_run_tables_keep_their_places(spark, sf001, tmp_path):
    first = {(r.artifact, r.target): r for r in modeling.run_tables(spark, sf001, str(tmp_path)).collect()}
    again = {(r.artifact, r.target): r for r in modeling.run_tables(spark, sf001, str(tmp_path)).collect()}
    assert first == again and len({r.location for r in first.values()}) == 8
    assert all(spark.read.parquet(r.location).count() == r.rows for r in first.values())
    exported = modeling.training_set_export(spark, sf001).groupBy("target_name").count().collect()
    assert {r.target_name: r["count"] for r in exported} == {t: r.rows for (a, t), r in first.items() if a == "training_set" and r.rows}
