"""Label, quality and retention jobs against independent DuckDB statements."""

import os

import pytest

from lapselab.plans import labels, labels_sql, privacy, quality, retention
from tests.helpers import assert_same_rows, duck

CASES = {
    "product_history": (retention.product_history, labels_sql.PRODUCT_HISTORY),
    "customer_erasure": (privacy.customer_erasure, privacy.CUSTOMER_ERASURE),
    "churn_labels": (labels.churn_labels, labels_sql.CHURN_LABELS),
    "labels_as_loaded": (labels.labels_as_loaded, labels_sql.LABELS_AS_LOADED),
    "eligible_snapshots": (labels.eligible_snapshots, labels_sql.ELIGIBLE_SNAPSHOTS),
    "policy_anchor_dates": (labels.policy_anchor_dates, labels_sql.POLICY_ANCHOR_DATES),
    "policy_months": (labels.policy_months, labels_sql.POLICY_MONTHS),
    "renewal_calendar": (labels.renewal_calendar, labels_sql.RENEWAL_CALENDAR),
    "retained_renewals": (labels.retained_renewals, labels_sql.RETAINED_RENEWALS),
    "scoring_cohort": (labels.scoring_cohort, labels_sql.SCORING_COHORT),
    "hash_split": (labels.hash_split, labels_sql.HASH_SPLIT),
    "grouped_split": (labels.grouped_split, labels_sql.GROUPED_SPLIT),
    "split_counts": (labels.split_counts, labels_sql.SPLIT_COUNTS),
    "label_revisions": (labels.label_revisions, labels_sql.LABEL_REVISIONS),
    "churn_rate_by_family_month": (retention.churn_rate_by_family_month, labels_sql.CHURN_RATE_BY_FAMILY_MONTH),
    "churn_by_policy_year": (retention.churn_by_policy_year, labels_sql.CHURN_BY_POLICY_YEAR),
    "retention_by_start_cohort": (retention.retention_by_start_cohort, labels_sql.RETENTION_BY_START_COHORT),
    "family_migrations": (retention.family_migrations, labels_sql.FAMILY_MIGRATIONS),
    "renewal_streaks": (retention.renewal_streaks, labels_sql.RENEWAL_STREAKS),
    "cohort_backfill": (retention.cohort_backfill, labels_sql.COHORT_BACKFILL),
    "active_policies_by_month": (quality.active_policies_by_month, labels_sql.ACTIVE_POLICIES_BY_MONTH),
    "multi_policy_customers": (quality.multi_policy_customers, labels_sql.MULTI_POLICY_CUSTOMERS),
    "snapshot_gaps": (quality.snapshot_gaps, labels_sql.SNAPSHOT_GAPS),
    "start_date_restatements": (quality.start_date_restatements, labels_sql.START_DATE_RESTATEMENTS),
    "snapshot_quality_report": (quality.snapshot_quality_report, labels_sql.SNAPSHOT_QUALITY_REPORT),
    "duplicate_snapshots": (quality.duplicate_snapshots, labels_sql.DUPLICATE_SNAPSHOTS),
    "late_snapshot_arrivals": (quality.late_snapshot_arrivals, labels_sql.LATE_SNAPSHOT_ARRIVALS),
    "product_code_audit": (quality.product_code_audit, labels_sql.PRODUCT_CODE_AUDIT),
    "request_retries": (quality.request_retries, labels_sql.REQUEST_RETRIES),
    "in_force_months": (labels.in_force_months, labels_sql.IN_FORCE_MONTHS),
    "policy_tenure": (labels.policy_tenure, labels_sql.POLICY_TENURE),
    "matured_renewals": (labels.matured_renewals, labels_sql.MATURED_RENEWALS),
    "churn_flags": (labels.churn_flags, labels_sql.CHURN_FLAGS),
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
