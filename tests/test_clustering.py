"""Rows are dealt out by key once, before they are grouped."""

import datetime as dt

from lapselab.operators import asof, clustering, renewals
from lapselab.plans import quality, retention
from lapselab.sources.schemas import POLICY_SNAPSHOTS, PRODUCTS

D, T = dt.date, dt.datetime


def plan(df):
    """The physical plan, from the result down to the scans."""
    return df._jdf.queryExecution().executedPlan().toString()


def grouped_as_read(df):
    """Whether rows are aggregated in the tasks that read them."""
    return "Aggregate" in plan(df).rpartition("Exchange")[2]


def test_large_inputs_get_more_parts(spark, monkeypatch):
    monkeypatch.setattr(clustering, "ROWS_PER_PART", 10)
    assert clustering.clustered(spark.range(1000), "id").rdd.getNumPartitions() == 100


def test_feature_lookup_gets_more_parts_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(asof, "WIDE_ROWS_PER_PART", 10, raising=False)
    left = spark.range(100).selectExpr("string(id) c", "date'2020-02-01' day")
    facts = spark.range(100).selectExpr("string(id) c", "date'2020-01-01' t", "1 version", "id v")
    found = asof.latest_versions(left, "day", "c", {"m": (facts, ["c"], "t", "version", ["v"])})
    assert found.rdd.getNumPartitions() >= 20
    assert all(r.m.v == int(r.c) for r in found.collect())


def test_policy_months_shuffle_once(spark):
    rows = [(D(2020, m, 1), "c", "p", D(2020, 1, 1), "A", "NETWORK") for m in (1, 1, 2)]
    eligible = spark.createDataFrame(
        rows, "period date, customer_id string, policy_id string, start_date date, product_code string, family string"
    )
    months = renewals.policy_months(eligible)
    assert plan(months).count("Exchange") == 1
    assert sorted(r.period for r in months.collect()) == [D(2020, 1, 1), D(2020, 2, 1)]


def stored_snapshots(spark, folder):
    """A folder with one snapshot row and its product."""
    row = (D(2020, 1, 1), "c", "p", D(2020, 1, 1), "A", "T", T(2020, 2, 2))
    spark.createDataFrame([row], POLICY_SNAPSHOTS).write.parquet(f"{folder}/policy_snapshots.parquet")
    product = {"product_code": "A", "family": "NETWORK"}
    spark.createDataFrame([tuple(product.get(f.name) for f in PRODUCTS)], PRODUCTS).write.parquet(f"{folder}/products.parquet")
    return str(folder)


def test_snapshot_quality_groups_after_the_shuffle(spark, tmp_path):
    report = quality.snapshot_quality_report(spark, stored_snapshots(spark, tmp_path))
    assert not grouped_as_read(report)
    assert [(r.rows, r.eligible) for r in report.collect()] == [(1, 1)]


def test_product_history_groups_after_the_shuffle(spark, tmp_path):
    history = retention.product_history(spark, stored_snapshots(spark, tmp_path))
    assert plan(history).count("Exchange hashpartitioning") == 1
    assert [(r.product_code, r.months_seen) for r in history.collect()] == [("A", 1)]
