"""Ranking metrics computed as grouped aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselab.session import new_workspace
from lapselab.sinks.tables import write_table


def running_total(df: DataFrame, groups: list[str], order: list, value: F.Column, name: str) -> DataFrame:
    """Adds ``name``: the running sum of ``value`` within each group in ``order``, inclusive.

    A window over a whole group would hold the group in one task.  Instead the rows
    are range-partitioned on (groups, order), so a large group spans several
    partitions; each partition's group totals give the offsets of the later
    partitions, and the running sum inside a partition is a window over that
    partition's slice only.  The partitioned rows are stored before both steps read
    them: computed twice, they could be cut at different places.  Rows with equal (groups, order) keys should be
    unique, or their order among themselves is arbitrary.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("__v", value).repartitionByRange(n, *groups, *order).withColumn("__pid", F.spark_partition_id())
    parts = write_table(cut, new_workspace(spark, "running-total"))
    totals = parts.groupBy("__pid", *groups).agg(F.sum("__v").alias("__part"))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *groups, F.coalesce(F.sum("__part").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy("__pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = parts.withColumn("__local", F.sum("__v").over(local))
    same = [with_local[c].eqNullSafe(offsets[c]) for c in ["__pid", *groups]]
    total = (F.col("__offset") + F.col("__local")).alias(name)
    return with_local.join(offsets, same).select(*[with_local[c] for c in df.columns], total)


def grouped_auc(df: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve per group; ties count one half.

    Rows are first reduced to (group, score) counts of positives p and negatives n
    (partial aggregation).  With c the running count of negatives up to and
    including a score (a distributed running total), AUC = sum(p * (c - n / 2)) /
    (P * N); NULL when a class is absent.
    """
    per_score = df.groupBy(*groups, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("p"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("n"),
    )
    ranked = running_total(per_score, groups, [F.col(score).asc()], F.col("n"), "c")
    out = ranked.groupBy(*groups).agg(
        F.sum(F.col("p") * (F.col("c") - F.col("n") / 2)).alias("area"),
        F.sum("p").alias("pos"),
        F.sum("n").alias("neg"),
    )
    auc = F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("area") / (F.col("pos") * F.col("neg")))
    return out.select(*groups, (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("positives"), auc.alias("auc"))


def psi_terms(actual: F.Column, expected: F.Column, floor: float = 0.0001) -> F.Column:
    a = F.greatest(F.coalesce(actual, F.lit(0.0)), F.lit(floor))
    e = F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(floor))
    return (a - e) * F.log(a / e)
