"""Feature jobs against DuckDB statements built on ASOF LEFT JOIN."""

import os

import pytest

from lapselab.plans import features, features_sql
from lapselab.sources.schemas import POLICY_FEATURES
from tests.helpers import assert_same_rows, duck

CASES = {
    "feature_version_dedupe": (features.feature_version_dedupe, features_sql.FEATURE_VERSION_DEDUPE),
    "point_in_time_person_features": (features.point_in_time_person_features, features_sql.POINT_IN_TIME_PERSON_FEATURES),
    "feature_freshness": (features.feature_freshness, features_sql.FEATURE_FRESHNESS),
    "feature_coverage": (features.feature_coverage, features_sql.FEATURE_COVERAGE),
    "churn_by_segment": (features.churn_by_segment, features_sql.CHURN_BY_SEGMENT),
    "churn_by_claim_band": (features.churn_by_claim_band, features_sql.CHURN_BY_CLAIM_BAND),
    "clean_district": (features.clean_district, features_sql.CLEAN_DISTRICT),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    got = fn(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, expected)


def test_policy_values_match_asof_join(spark, sf01):
    """The policy map carries exactly the values of the DuckDB as-of match, NaN included."""
    got = features.point_in_time_policy_features(spark, sf01).collect()
    cols = ", ".join(POLICY_FEATURES)
    sql = f"WITH {features_sql.feature_base()} SELECT event_date, customer_id, policy_id, family, policy_feature_date, {cols} FROM policy_match"
    expected = duck(sf01).execute(sql).fetchall()
    flat = [
        (r.event_date, r.customer_id, r.policy_id, r.family, r.policy_feature_date,
         *[r.policy_values[n] for n in POLICY_FEATURES])
        for r in got
    ]
    for r in got:
        assert sorted(r.policy_values) == sorted(POLICY_FEATURES)
    assert_same_rows(flat, expected)
