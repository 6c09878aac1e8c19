"""Policy months, anchor dates, renewal calendar, churn labels and scoring cohorts.

Shape of the plan: one exchange clusters the rows by (customer, policy), and every
later step (merging copies, anchor window, renewal grouping, label and cohort
derivation) is keyed by a superset of those two columns, so it runs without a
further shuffle.  Each group holds at most one row per calendar month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, ChurnConfig
from lapselab.functions import dates
from lapselab.functions.dates import timestamp_literal
from lapselab.operators.clustering import clustered

POLICY_KEYS = ["customer_id", "policy_id"]
FAMILY_KEYS = ["customer_id", "policy_id", "family"]


def policy_months(eligible: DataFrame) -> DataFrame:
    """One row per (period, customer, policy, family) with the policy's anchor.

    anchor_date is the start date of the earliest eligible month (earliest non-NULL
    start on ties, NULL only if all are NULL); first_period is that month, and
    min_start_date the smallest start date seen.  Families do not split a policy;
    NULL customer_id is one key value.
    """
    per_month = clustered(eligible, *POLICY_KEYS).groupBy("customer_id", "policy_id", "family", "period").agg(
        F.min("start_date").alias("month_start")  # earliest non-NULL start of the month
    )
    w = Window.partitionBy(*POLICY_KEYS)
    start = F.col("month_start")
    first = F.min(F.struct(F.col("period"), start.isNull().alias("missing"), start.alias("start"))).over(w)
    return per_month.select(
        "period",
        "customer_id",
        "policy_id",
        "family",
        first["start"].alias("anchor_date"),
        first["period"].alias("first_period"),
        F.min(start).over(w).alias("min_start_date"),
    )


def policy_anchors(months: DataFrame) -> DataFrame:
    """One row per (customer, policy): first_period, anchor_date, min_start_date."""
    return months.groupBy(*POLICY_KEYS).agg(
        F.first("first_period").alias("first_period"),
        F.first("anchor_date").alias("anchor_date"),
        F.first("min_start_date").alias("min_start_date"),
    )


def _in_force(months: DataFrame) -> DataFrame:
    return months.where(F.col("anchor_date").isNotNull() & (F.col("period") >= F.col("anchor_date")))


def renewal_calendar(months: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """One row per observed policy year: renewal and check dates, months seen."""
    year = dates.policy_year(F.col("anchor_date"), F.col("period"), cfg.term_months)
    in_force = _in_force(months).select(*FAMILY_KEYS, "period", "anchor_date", year.alias("policy_year"))
    event = dates.renewal_date(F.col("anchor_date"), F.col("policy_year"), cfg.term_months)
    return (
        in_force.groupBy(*FAMILY_KEYS, event.alias("event_date"))
        .agg(F.min("policy_year").alias("policy_year"), F.count("period").alias("months_seen"))
        .select(
            *FAMILY_KEYS,
            "event_date",
            dates.check_date(F.col("event_date"), cfg.check_offset_months).alias("check_date"),
            "policy_year",
            "months_seen",
        )
    )


def retained_renewals(calendar: DataFrame, months: DataFrame) -> DataFrame:
    """Renewals with a month of the same family at exactly the check date (semi-join).

    The equi-join drops NULL keys, so a NULL customer is never retained.
    """
    seen = months.select(*FAMILY_KEYS, F.col("period").alias("check_date"))
    return calendar.join(seen, [*FAMILY_KEYS, "check_date"], "left_semi").select(
        *FAMILY_KEYS, "event_date", "check_date"
    )


def family_histories(months: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Per (customer, policy, family): its anchor, the months held and the renewal dates.

    Both arrays hold at most one entry per calendar month of the policy's history.
    """
    return _with_renewals(months.groupBy(*FAMILY_KEYS, "anchor_date").agg(F.collect_set("period").alias("months")), cfg)


def snapshot_histories(eligible: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """The ``family_histories`` of eligible snapshots, without a row for each policy month.

    The snapshots are grouped once, and anchors are then compared between a policy's families only.
    """
    start = F.col("start_date")
    held = clustered(eligible, *POLICY_KEYS).groupBy(*FAMILY_KEYS).agg(
        F.collect_set("period").alias("months"),
        F.min(F.struct("period", start.isNull().alias("missing"), start.alias("start"))).alias("first"),
    )
    first = F.min("first").over(Window.partitionBy(*POLICY_KEYS))
    return _with_renewals(held.select(*FAMILY_KEYS, first["start"].alias("anchor_date"), "months"), cfg)


def _with_renewals(held: DataFrame, cfg: ChurnConfig) -> DataFrame:
    """Adds the renewal date of each policy year with a month held, and the last month."""
    anchor = F.col("anchor_date")
    in_force = F.filter("months", lambda month: month >= anchor)
    years = F.array_distinct(F.transform(in_force, lambda month: dates.policy_year(anchor, month, cfg.term_months)))
    renewals = F.transform(years, lambda year: dates.renewal_date(anchor, year, cfg.term_months))
    return held.select(
        *FAMILY_KEYS, "anchor_date", "months", renewals.alias("renewals"), F.array_max("months").alias("last_period")
    )


def labels_long(histories: DataFrame, run_month: dt.date | None, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """One row per renewal before ``run_month`` (all when None) with ``churned`` 0/1.

    Also carries anchor_date, check_date and policy_year (0 for the first renewal).

    A renewal survives when its family was held exactly at the check date.  A NULL
    customer_id never matches, so it churns.  ``churned_in_month`` is the milder flag: the
    family held at any time in the month of the check date is enough.
    """
    exploded = histories.select(
        *FAMILY_KEYS, "anchor_date", "months", F.explode("renewals").alias("event_date")
    )
    if run_month is not None:
        exploded = exploded.where(F.col("event_date") < F.lit(run_month))
    check = dates.check_date(F.col("event_date"), cfg.check_offset_months)
    retained = F.array_contains(F.col("months"), check) & F.col("customer_id").isNotNull()
    in_month = F.exists("months", lambda m: dates.first_of_month(m) == dates.first_of_month(check))
    in_month = in_month & F.col("customer_id").isNotNull()
    year = (dates.months_crossed(F.col("anchor_date"), F.col("event_date")) / cfg.term_months - 1).cast("int")
    return exploded.select(
        "event_date",
        *FAMILY_KEYS,
        F.when(retained, 0).otherwise(1).cast("long").alias("churned"),
        "anchor_date",
        check.alias("check_date"),
        year.alias("policy_year"),
        F.when(in_month, 0).otherwise(1).cast("long").alias("churned_in_month"),
    )


def widen_targets(df: DataFrame, value: Column, cfg: ChurnConfig = DEFAULT) -> list[Column]:
    """One column per family target: ``value`` on the row's family, NULL elsewhere."""
    return [
        F.when(F.col("family") == F.lit(fam), value).cast("long").alias(cfg.target(fam)) for fam in cfg.families
    ]


def labels_wide(long: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """The label table: keys, family and one churn column per family target."""
    return long.select("event_date", *FAMILY_KEYS, *widen_targets(long, F.col("churned"), cfg))


def scoring_cohort(
    histories: DataFrame, run_month: dt.date, run_time: dt.datetime, cfg: ChurnConfig = DEFAULT
) -> DataFrame:
    """Policies and families with a renewal on or after ``run_month``, stamped for scoring."""
    due = histories.where(F.exists("renewals", lambda e: e >= F.lit(run_month)))
    return due.select(
        F.lit(run_month).alias("event_date"),
        timestamp_literal(run_time).alias("scored_at"),
        *FAMILY_KEYS,
        *widen_targets(due, F.lit(1), cfg),
    )
