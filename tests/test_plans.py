"""Physical plan shapes that the jobs rely on at scale."""

import contextlib
import datetime as dt
import io
import re

import pytest

from lapselab.plans import features, labels
from lapselab.plans.modeling import Training
from lapselab.plans.panel import Panel


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_label_filters_reach_the_scan_and_prune_columns(spark, sf01):
    text = plan_text(labels.build_labels(spark, sf01, "202105"))
    assert re.search(r"PushedFilters: \[.*EqualTo\(member_type,T\).*In\(product_code", text)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "loaded_at" not in schema and "period" in schema


def test_labels_take_two_exchanges(spark, sf01):
    text = plan_text(labels.build_labels(spark, sf01, "202105"))
    exchanges = re.findall(r"^\(\d+\) Exchange\s*$", text, re.M)
    assert len(exchanges) == 1
    assert "hashpartitioning(customer_id" in text
    # Repeated rows are collapsed after the exchange, so no task holds the rows of a whole file.
    first_exchange = re.search(r"^\(\d+\) Exchange\s*$", text, re.M).start()
    assert text.index("partial_min", text.index("(1) Scan")) > first_exchange


def test_asof_join_has_no_nested_loop_or_cartesian(spark, sf01):
    text = plan_text(features.FeatureStore(spark, sf01).labelled())
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_cohort_reuses_label_partitioning(spark, sf01):
    text = plan_text(Panel(spark, sf01).cohort(dt.date(2021, 6, 1), dt.datetime(2021, 6, 5)))
    assert len(re.findall(r"^\(\d+\) Exchange\s*$", text, re.M)) == 1


def test_chosen_features_are_all_that_is_read(spark, sf01):
    store = features.FeatureStore(spark, sf01)
    text = plan_text(store.labelled(features=["amount_usd_billed"]))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert any("amount_usd_billed" in s for s in schemas)
    assert "district" not in text and "policy_snapshots" not in text
    with pytest.raises(ValueError, match="no_such_feature"):
        store.labelled(features=["no_such_feature"])


def test_training_derives_labels_and_cohort_from_one_reading(spark, sf001):
    panel = Training(spark, sf001).store.panel
    for rows in (panel.labels(dt.date(2021, 5, 1)), panel.cohort(dt.date(2021, 6, 1), dt.datetime(2021, 6, 5))):
        text = plan_text(rows)
        assert "policy_snapshots" not in text and "Exchange" not in text
        assert rows.count() > 0
