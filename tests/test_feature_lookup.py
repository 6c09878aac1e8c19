"""Features of both views are matched to rows by customer, policy and date."""

import datetime as dt

from lapselab.operators import features as feat
from lapselab.sources.schemas import PERSON_FEATURE_TABLE, POLICY_FEATURE_TABLE

D, T = dt.date, dt.datetime


def test_both_views_are_matched_in_one_shuffle(spark):
    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    def claims(customer, policy, date, computed, value):
        return {"customer_id": customer, "policy_id": policy, "feature_date": date, "computed_at": computed, "flag_wellness": value}

    policy = table(POLICY_FEATURE_TABLE, [
        claims("a", "p", D(2020, 1, 1), T(2020, 2, 1), 1.0),
        claims("a", "p", D(2020, 1, 1), T(2020, 3, 1), 2.0),  # restated
        claims("a", "p", D(2020, 5, 1), T(2020, 6, 1), 3.0),
        claims("a", "q", D(2020, 2, 1), T(2020, 3, 1), 4.0),
        claims(None, "p", D(2020, 1, 1), T(2020, 2, 1), 5.0),
    ])
    person = table(PERSON_FEATURE_TABLE, [
        {"customer_id": "a", "feature_date": D(2020, 3, 1), "ingested_at": T(2020, 3, 2), "sex": "F"},
        {"customer_id": "a", "feature_date": D(2020, 4, 1), "ingested_at": T(2020, 4, 2)},  # a missing value stays missing
    ])
    asked = [("a", "p", D(2020, 3, 1)), ("a", "p", D(2020, 3, 1)), ("a", "p", D(2020, 5, 1)), ("a", None, D(2020, 3, 1)),
             ("a", "q", D(2020, 1, 1)), (None, "p", D(2020, 3, 1))]
    left = spark.createDataFrame(asked, "customer_id string, policy_id string, event_date date")
    found = feat.enrich(left, policy, person, "event_date")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = [(*r[:3], r.pol and r.pol.flag_wellness, r.per and r.per.feature_date, r.per and r.per.sex) for r in found.collect()]
    march = (D(2020, 3, 1), "F")
    assert sorted(got, key=str) == sorted([
        (*asked[0], 2.0, *march), (*asked[1], 2.0, *march), (*asked[2], 3.0, D(2020, 4, 1), None), (*asked[3], None, *march),
        (*asked[4], None, None, None), (*asked[5], None, None, None),
    ], key=str)
