"""Cases that small or regular inputs do not show."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapselab.operators import eligibility, profiling
from lapselab.operators.metrics import grouped_auc, running_total
from lapselab.plans.panel import Panel
from lapselab.sinks.merge import MonthPartitionedTable, new_rows_win


@pytest.mark.parametrize("partitions", ["7", "32"])
def test_running_total_over_a_million_scores(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(1_000_000).select(
            (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("s"), F.sha1(F.col("id").cast("string")).alias("extra")
        )
        got = running_total(rows, ["g"], [F.col("s").asc()], F.lit(1), "r")
        rank = F.row_number().over(Window.partitionBy("g").orderBy("s"))
        assert got.columns == ["g", "s", "extra", "r"]
        assert got.withColumn("want", rank).where("r <> want").count() == 0
        assert got.count() == 1_000_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_auc_over_many_scores_equals_rank_sum(spark):
    rows = spark.range(300_000).select(
        F.lit(1).alias("g"), F.xxhash64("id").alias("s"), (F.xxhash64(F.lit(1), "id") % 5 == 0).cast("int").alias("y")
    )
    found = rows.toPandas()
    rank = found["s"].rank()
    n1 = int(found["y"].sum())
    want = (rank[found["y"] == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * (len(found) - n1))
    assert grouped_auc(rows, ["g"], "y", "s").first().auc == pytest.approx(want)


def test_associations_of_constant_and_empty_features(spark):
    rows = spark.createDataFrame(
        [(float(i), 2.5, None, "a" if i % 2 else "b", None, i % 2) for i in range(10)],
        "x double, constant double, empty double, word string, nothing string, y int",
    )
    got = {r.feature: r.value for r in profiling.associations(rows, ["x", "constant", "empty"], ["word", "nothing"], "y").collect()}
    assert set(got) == {"x", "constant", "empty", "word", "nothing"}
    assert got["constant"] is None and got["empty"] is None
    assert got["x"] == pytest.approx(np.corrcoef(np.arange(10), np.arange(10) % 2)[0, 1])
    assert math.isclose(got["word"], 1.0)


def test_merge_drops_a_month_whose_last_row_is_deleted(spark, tmp_path):
    start = spark.createDataFrame([(1, "a", "2021-01"), (2, "b", "2021-02")], "id int, v string, month string")
    table = MonthPartitionedTable(spark, str(tmp_path / "labels"), start.schema, "month")
    table.overwrite(start)
    gone = start.where("id = 1")
    table.merge(start.limit(0), new_rows_win(["id"]), deletes=gone, keys=["id"])
    assert [tuple(r) for r in table.read().collect()] == [(2, "b", "2021-02")]


def test_large_catalogs_give_the_same_rows(spark, sf01, monkeypatch):
    panel = Panel(spark, sf01)
    tables = panel.tables
    inlined = eligibility.eligible_snapshots(tables.policy_snapshots, tables.products)
    count = inlined.count()
    monkeypatch.setattr(eligibility, "MAX_INLINE_CODES", 0)
    joined = eligibility.eligible_snapshots(tables.policy_snapshots, tables.products)
    assert joined.count() == count and joined.exceptAll(inlined).count() == 0
