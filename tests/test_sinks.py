"""Prediction-table month replacement and key merges."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lapselab.sinks.merge import MonthPartitionedTable, new_rows_win, newest_wins
from lapselab.sinks.predictions import COLUMNS, PredictionTable
from lapselab.sources.schemas import PRIOR_SCORES

D = dt.date


def _scratch(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), "tests", f"{name}-{uuid.uuid4().hex[:8]}")


def _batch(spark, month, targets, score):
    rows = [(month, dt.datetime(month.year, month.month, 2), "C1", f"P{i}", "0.1.0", t, score) for i in range(3) for t in targets]
    return spark.createDataFrame(rows, PRIOR_SCORES)


def test_replace_month(spark):
    targets = ["churn_network", "churn_priority"]
    table = PredictionTable(spark, _scratch(spark, "predictions"))
    table.create_from(_batch(spark, D(2021, 4, 1), targets, 0.1))
    table.replace_month(D(2021, 5, 1), _batch(spark, D(2021, 5, 1), targets, 0.2))
    table.replace_month(D(2021, 5, 1), _batch(spark, D(2021, 5, 1), targets, 0.3))
    got = table.read()
    assert got.where(F.col("event_date") == D(2021, 5, 1)).count() == 6
    assert {r.score for r in got.where(F.col("event_date") == D(2021, 5, 1)).collect()} == {0.3}
    assert {r.target for r in got.collect()} == set(targets)
    again = table.read().collect()
    table.replace_month(D(2021, 5, 1), _batch(spark, D(2021, 5, 1), targets, 0.3))
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(map(tuple, again), key=str)
    table.replace_month(D(2021, 5, 1), spark.createDataFrame([], PRIOR_SCORES))
    left = table.read()
    assert left.where(F.col("event_date") == D(2021, 5, 1)).count() == 0
    assert left.where(F.col("event_date") == D(2021, 4, 1)).count() == 6


def test_replace_month_rejects_other_months(spark):
    table = PredictionTable(spark, _scratch(spark, "predictions"))
    table.create_from(_batch(spark, D(2021, 4, 1), ["churn_network"], 0.1))
    mixed = _batch(spark, D(2021, 5, 1), ["churn_network"], 0.2).unionByName(_batch(spark, D(2021, 6, 1), ["churn_network"], 0.9))
    assert table.replace_month(D(2021, 5, 1), mixed) == 3
    assert table.read().where(F.col("event_date") == D(2021, 6, 1)).count() == 0
    assert list(table.read().columns) == COLUMNS


@pytest.mark.parametrize("splits", [1, 3])
def test_newest_version_wins_whatever_the_batching(spark, splits):
    schema = "k string, feature_date date, computed_at timestamp_ntz, x double"
    rows = [("a", D(2020, 1, 1), dt.datetime(2020, 2, i + 1), float(i)) for i in range(6)]
    rows += [("b", D(2020, 2, 1), dt.datetime(2020, 3, 1), None), ("b", D(2020, 2, 1), dt.datetime(2020, 3, 1), None)]
    table = MonthPartitionedTable(spark, _scratch(spark, "merge"), spark.createDataFrame([], schema).schema, "feature_date")
    resolve = newest_wins(["k", "feature_date"], "computed_at")
    chunks = [rows[i::splits] for i in range(splits)]
    for c in chunks:
        table.merge(spark.createDataFrame(c, schema), resolve)
    table.merge(spark.createDataFrame(chunks[0], schema), resolve)
    got = sorted((r.k, r.x) for r in table.read().collect())
    assert got == [("a", 5.0), ("b", None)]


def test_a_stopped_run_leaves_the_newest_version_readable(spark, monkeypatch):
    schema = spark.createDataFrame([], "k string, month date, x int").schema
    table = MonthPartitionedTable(spark, _scratch(spark, "stopped"), schema, "month")
    before = [("a", D(2021, 1, 1), 1), ("b", D(2021, 2, 1), 1), ("c", None, 1)]
    changed = spark.createDataFrame([(k, m, 2) for k, m, _ in before], schema)
    assert table.read().count() == 0
    table.publish(spark.createDataFrame(before, schema))
    write = MonthPartitionedTable.write

    def stops_after_writing(self, rows):
        write(self, rows)
        raise KeyboardInterrupt

    monkeypatch.setattr(MonthPartitionedTable, "write", stops_after_writing)
    with pytest.raises(KeyboardInterrupt):
        table.merge(changed, new_rows_win(["k"]))
    monkeypatch.undo()
    assert table.versions() == [1]
    assert sorted(map(tuple, table.read().collect())) == before
    table.merge(changed, new_rows_win(["k"]))
    assert {r.x for r in table.read().collect()} == {2}
    assert sorted(map(tuple, table.read(1).collect())) == before
    assert [r.k for r in table.read(1, months=[None]).collect()] == ["c"]


def test_only_the_given_months_change(spark):
    schema = spark.createDataFrame([], "k string, month date").schema
    table = MonthPartitionedTable(spark, _scratch(spark, "months"), schema, "month")
    table.publish(spark.createDataFrame([("a", D(2021, 1, 1)), ("b", D(2021, 2, 1))], schema))
    with pytest.raises(ValueError):
        table.publish(spark.createDataFrame([("c", D(2021, 3, 1))], schema), [D(2021, 2, 1)])
    table.publish(spark.createDataFrame([], schema), [D(2021, 2, 1)])
    assert [r.k for r in table.read().collect()] == ["a"]
