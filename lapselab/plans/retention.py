"""Retention reports built on the label table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, TRAINING_RUN_MONTH
from lapselab.operators.clustering import clustered
from lapselab.plans.panel import Panel

RUN_MONTH = TRAINING_RUN_MONTH


def _rates(df: DataFrame, keys: list, label: str = "churned") -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("renewals"), F.sum(label).cast("long").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("renewals"))
    )


def churn_rate_by_family_month(spark: SparkSession, root: str) -> DataFrame:
    """Churn at renewal per family and renewal month."""
    labels = Panel(spark, root).labels_long(RUN_MONTH)
    return _rates(labels, ["family", F.trunc("event_date", "month").alias("month")])


def churn_by_policy_year(spark: SparkSession, root: str) -> DataFrame:
    """Churn at renewal by completed policy years (0 for the first renewal), per family."""
    labels = Panel(spark, root).labels_long(RUN_MONTH)
    return _rates(labels, ["family", "policy_year"])


def retention_by_start_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Share retained at each successive renewal for policies anchored in each year."""
    labels = Panel(spark, root).labels_long(RUN_MONTH)
    return (
        labels.groupBy(
            "family",
            F.year("anchor_date").alias("anchor_year"),
            (F.col("policy_year") + 1).alias("renewal_number"),
        )
        .agg(F.count(F.lit(1)).alias("renewals"), F.count_if(F.col("churned") == 0).alias("retained"))
        .withColumn("retention_rate", F.col("retained") / F.col("renewals"))
    )


def family_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Churned renewals whose policy continued in another family at the check date."""
    panel = Panel(spark, root)
    churned = panel.labels_long(RUN_MONTH).where(
        (F.col("churned") == 1) & F.col("customer_id").isNotNull()
    ).alias("l")
    held = panel.months.select("customer_id", "policy_id", "family", "period").alias("m")
    moved = churned.join(
        held,
        (F.col("l.customer_id") == F.col("m.customer_id"))
        & (F.col("l.policy_id") == F.col("m.policy_id"))
        & (F.col("l.check_date") == F.col("m.period"))
        & (F.col("l.family") != F.col("m.family")),
    )
    return moved.groupBy(F.col("l.family").alias("from_family"), F.col("m.family").alias("to_family")).agg(
        F.count(F.lit(1)).alias("moves")
    )


def renewal_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive renewals survived from the first renewal until the first churn."""
    labels = Panel(spark, root).labels_long(RUN_MONTH)
    keys = ["customer_id", "policy_id", "family"]
    w = Window.partitionBy(*keys)
    first_churn = F.min(F.when(F.col("churned") == 1, F.col("event_date"))).over(w)
    marked = labels.select(*keys, "event_date", first_churn.alias("first_churn_date"))
    before = F.col("first_churn_date").isNull() | (F.col("event_date") < F.col("first_churn_date"))
    return marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("renewals"),
        F.count_if(before).alias("streak"),
        F.max(F.col("first_churn_date").isNotNull()).alias("ended"),
        F.max("first_churn_date").alias("first_churn_date"),
    )


def cohort_backfill(
    spark: SparkSession,
    root: str,
    first_month: dt.date = dt.date(2020, 12, 1),
    last_month: dt.date = dt.date(2021, 6, 1),
) -> DataFrame:
    """Scoring-cohort size per family for each past run month in a range.

    Each (policy, family) history is expanded to the run months it was due in (run
    month at most its last renewal) with a generator, so no cross join is planned.
    """
    hist = Panel(spark, root).histories
    last_due = F.trunc(F.array_max("renewals"), "month")
    upper = F.least(last_due, F.lit(last_month))  # least() skips NULL, hence the guard below
    due = hist.where(last_due.isNotNull() & (upper >= F.lit(first_month))).select(
        "family",
        "last_period",
        F.explode(F.sequence(F.lit(first_month), upper, F.expr("INTERVAL 1 MONTH"))).alias("run_month"),
    )
    left = F.col("last_period") < F.add_months("run_month", -1)
    return due.groupBy("run_month", "family").agg(
        F.count(F.lit(1)).alias("policies"), F.count_if(left).alias("left_already")
    )


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Change log of the product that each policy held, one row per span of months with one code.

    A month with several codes has that of its latest load, and of equal loads the smallest.
    Months that were not observed do not end a span.
    """
    tables = Panel(spark, root).tables
    codes = tables.products.select("product_code", F.col("family").alias("product_family"))
    holders = tables.policy_snapshots.where(F.col("member_type") == DEFAULT.holder_code).join(codes, "product_code")
    policy = ["customer_id", "policy_id"]
    latest_first = F.struct(-F.unix_micros(F.col("loaded_at").cast("timestamp")), "product_code")
    months = clustered(holders, *policy).groupBy(*policy, F.trunc("period", "month").alias("month")).agg(
        F.min_by(F.struct("product_code", "product_family"), latest_first).alias("held")
    )
    in_order = Window.partitionBy(*policy).orderBy("month")
    before = F.lag("held.product_code").over(in_order)
    begins = F.col("before").isNull() | (F.col("before") != F.col("held.product_code"))
    spans = months.withColumn("before", before).withColumn("span", F.count_if(begins).over(in_order))
    return spans.groupBy(*policy, "span").agg(
        F.min("month").alias("valid_from"),
        F.max("month").alias("valid_to"),
        F.first("held").alias("held"),
        F.min_by("before", "month").alias("previous_code"),
        F.count(F.lit(1)).alias("months_seen"),
    ).select(
        *policy, "valid_from", "valid_to", "held.product_code", F.col("held.product_family").alias("family"), "previous_code", "months_seen"
    )
