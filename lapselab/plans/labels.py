"""Label jobs: eligible rows, anchors, renewal calendar, labels, cohorts and splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, SCORING_RUN_MONTH, SCORING_RUN_TIME, TRAINING_RUN_MONTH, ChurnConfig
from lapselab.functions import split
from lapselab.functions.dates import period_to_date
from lapselab.operators import renewals
from lapselab.operators.grouping import linked_groups
from lapselab.plans.panel import Panel
from lapselab.session import new_workspace
from lapselab.sinks.tables import write_table

LABEL_COLUMNS = ["event_date", "customer_id", "policy_id", "family"]
LOAD_CUTOFF = dt.datetime(2021, 5, 10, 0, 0, 0)


def eligible_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Holder rows of renewal-family products, tagged with their family."""
    return Panel(spark, root).eligible


def policy_anchor_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per policy and customer: first eligible month, anchor start date, smallest start date."""
    return renewals.policy_anchors(Panel(spark, root).months).select(
        "customer_id", "policy_id", "first_period", "anchor_date", "min_start_date"
    )


def policy_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct months each policy was held in each family, with its anchor date."""
    return Panel(spark, root).months.select("period", "customer_id", "policy_id", "family", "anchor_date")


def renewal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every observed policy year with its renewal and check dates."""
    return Panel(spark, root).calendar


def retained_renewals(spark: SparkSession, root: str) -> DataFrame:
    """Renewals survived: the same family was held exactly at the check date."""
    panel = Panel(spark, root)
    return renewals.retained_renewals(panel.calendar, panel.months)


def build_labels(
    spark: SparkSession,
    root: str,
    run_month: str | dt.date | None = TRAINING_RUN_MONTH,
    cfg: ChurnConfig = DEFAULT,
    loaded_before: dt.datetime | None = None,
) -> DataFrame:
    """The label table at ``run_month`` (validated once), not yet stored."""
    month = period_to_date(run_month)
    return Panel(spark, root, cfg, loaded_before).labels(month)


def churn_labels(spark: SparkSession, root: str, run_month: str | dt.date | None = "202105") -> DataFrame:
    """Yearly renewal churn labels per policy and family for renewals before the run month.

    The table is written to a fresh folder under the shared folder and returned
    as stored.
    """
    labels = build_labels(spark, root, run_month)
    return write_table(labels, new_workspace(spark, "labels"))


def scoring_cohort(
    spark: SparkSession,
    root: str,
    run_month: str | dt.date | None = SCORING_RUN_MONTH,
    run_time: dt.datetime = SCORING_RUN_TIME,
) -> DataFrame:
    """Policies and families with a renewal on or after the run month, stamped for scoring.

    The run month is resolved once (empty means the current month); the cohort
    is written to a fresh folder under the shared folder and returned as stored.
    """
    month = period_to_date(run_month)
    cohort = Panel(spark, root).cohort(month, run_time)
    return write_table(cohort, new_workspace(spark, "cohort"))


def with_split(labels: DataFrame) -> DataFrame:
    """Adds bucket and split from (event_date, customer_id, policy_id)."""
    key = split.split_key(F.col("event_date"), F.col("customer_id"), F.col("policy_id"))
    bucket = split.hash_bucket(key)
    return labels.withColumn("bucket", bucket).withColumn("split", split.split_name(F.col("bucket")))


def hash_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable TRAIN/VALIDATE/TEST split of the label rows (about 80/10/10)."""
    labels = Panel(spark, root).labels_long(TRAINING_RUN_MONTH)
    return with_split(labels).select(*LABEL_COLUMNS, "bucket", "split")


def grouped_split(spark: SparkSession, root: str) -> DataFrame:
    """Split of the label rows in which no customer and no policy stands in two splits.

    Policies linked by a customer, directly or through others, form a group named after its
    smallest policy; the whole group gets one split by that name's hash.
    """
    labels = write_table(Panel(spark, root).labels_long(TRAINING_RUN_MONTH).select(*LABEL_COLUMNS), new_workspace(spark, "labels"))
    grouped = labels.join(linked_groups(labels, "policy_id", "customer_id"), "policy_id")
    return grouped.select(*LABEL_COLUMNS, "group_id", split.split_name(split.hash_bucket(F.col("group_id"))).alias("split"))


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and churners per family target and split, to check balance before training."""
    cfg = DEFAULT
    labels = with_split(Panel(spark, root, cfg).labels_long(TRAINING_RUN_MONTH))
    target = F.concat(F.lit("churn_"), F.lower(F.col("family")))
    return (
        labels.groupBy(target.alias("target"), "split")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("churned").cast("long").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("rows"))
    )


def labels_as_loaded(
    spark: SparkSession, root: str, run_month: dt.date = TRAINING_RUN_MONTH, cutoff: dt.datetime = LOAD_CUTOFF
) -> DataFrame:
    """The label table as a run at ``cutoff`` saw it: only rows loaded before then."""
    return build_labels(spark, root, run_month, loaded_before=cutoff)


def label_revisions(
    spark: SparkSession, root: str, run_month: dt.date = TRAINING_RUN_MONTH, cutoff: dt.datetime = LOAD_CUTOFF
) -> DataFrame:
    """Labels that changed or appeared once late snapshot rows arrived."""
    then = Panel(spark, root, loaded_before=cutoff).labels_long(run_month).alias("a")
    now = Panel(spark, root).labels_long(run_month).alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in LABEL_COLUMNS]
    joined = then.join(now, cond, "full_outer")
    return joined.where(~F.col("a.churned").eqNullSafe(F.col("b.churned"))).select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in LABEL_COLUMNS],
        F.col("a.churned").alias("label_then"),
        F.col("b.churned").alias("label_now"),
    )


def in_force_months(spark: SparkSession, root: str) -> DataFrame:
    """Policy months on or after the anchor date: the months renewals are counted from."""
    months = Panel(spark, root).months
    return months.where(F.col("anchor_date").isNotNull() & (F.col("period") >= F.col("anchor_date"))).select(
        "period", "customer_id", "policy_id", "family", "anchor_date"
    )


def policy_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Per policy month in force: month boundaries crossed since the anchor and completed years."""
    from lapselab.functions import dates

    rows = in_force_months(spark, root)
    return rows.select(
        "period", "customer_id", "policy_id", "family", "anchor_date",
        dates.months_crossed(F.col("anchor_date"), F.col("period")).cast("int").alias("months_in_force"),
        dates.policy_year(F.col("anchor_date"), F.col("period")).alias("policy_years"),
    )


def matured_renewals(spark: SparkSession, root: str, run_month: dt.date = TRAINING_RUN_MONTH) -> DataFrame:
    """Renewals of the calendar strictly before the run month, the ones whose outcome is known."""
    return Panel(spark, root).calendar.where(F.col("event_date") < F.lit(run_month))


def churn_flags(spark: SparkSession, root: str) -> DataFrame:
    """The label table in long form: one churn flag per renewal and family at run month 2021-05."""
    return Panel(spark, root).labels_long(TRAINING_RUN_MONTH).select(*LABEL_COLUMNS, "churned")


def label_month_matching(spark: SparkSession, root: str, run_month: dt.date = TRAINING_RUN_MONTH) -> DataFrame:
    """Each label beside the one that any snapshot in the check month keeps from churning.

    Rows that differ are renewals, mostly of mid-month anchors, that only the exact date calls churned.
    """
    return Panel(spark, root).labels_long(run_month).select(
        *LABEL_COLUMNS, "check_date", F.col("churned").alias("churned_exact"), F.col("churned_in_month").alias("churned_month")
    )
