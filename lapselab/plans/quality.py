"""Data-quality jobs over the raw snapshots, the catalog and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapselab.config import DEFAULT
from lapselab.functions import dates
from lapselab.operators import eligibility, quality
from lapselab.operators.clustering import clustered
from lapselab.plans.panel import Panel
from lapselab.sources.tables import Tables


def _catalog_flags(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshots with ``in_products`` and ``family_code`` flags from the product catalog.

    The catalog is inlined as literals when small (size checked) and joined otherwise.
    """
    rows = products.select("product_code", "family").limit(eligibility.MAX_INLINE_CODES + 1).collect()
    code = F.col("product_code")
    if len(rows) <= eligibility.MAX_INLINE_CODES:
        codes = sorted({r["product_code"] for r in rows if r["product_code"] is not None})
        family_codes = sorted({r["product_code"] for r in rows if r["family"] is not None and r["product_code"] is not None})
        return snapshots.select(
            "*",
            F.coalesce(code.isin(codes) if codes else F.lit(False), F.lit(False)).alias("in_products"),
            F.coalesce(code.isin(family_codes) if family_codes else F.lit(False), F.lit(False)).alias("family_code"),
        )
    catalog = products.groupBy("product_code").agg(F.max(F.col("family").isNotNull()).alias("__has_family"))
    joined = snapshots.join(catalog, "product_code", "left")
    return joined.select(
        *snapshots.columns,
        joined["__has_family"].isNotNull().alias("in_products"),
        F.coalesce(joined["__has_family"], F.lit(False)).alias("family_code"),
    )


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot month: rows, repeats and the rows each defect affects."""
    cfg = DEFAULT
    t = Tables(spark, root)
    all_cols = quality.SNAPSHOT_ROW + ["loaded_at"]
    snapshots = clustered(t.policy_snapshots, "policy_id", "customer_id", "period")
    distinct_rows = snapshots.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies"))
    flagged = _catalog_flags(distinct_rows, t.products)
    holder = F.coalesce(F.col("member_type") == F.lit(cfg.holder_code), F.lit(False))
    flags = {
        "null_customer": F.col("customer_id").isNull(),
        "null_start": F.col("start_date").isNull(),
        "not_holder": ~holder,
        "unknown_code": ~F.col("in_products"),
        "other_line": F.col("in_products") & ~F.col("family_code"),
        "eligible": holder & F.col("family_code"),
    }
    return flagged.groupBy("period").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        *[F.sum(F.when(cond, F.col("copies")).otherwise(0)).cast("long").alias(name) for name, cond in flags.items()],
    )


def duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows delivered more than once, with copies and distinct load times."""
    return quality.duplicate_rows(Tables(spark, root).policy_snapshots)


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months missing inside a policy's eligible history, with the length of each gap."""
    months = Panel(spark, root).months
    held = months.select("customer_id", "policy_id", F.trunc("period", "month").alias("period")).distinct()
    w = Window.partitionBy("customer_id", "policy_id").orderBy("period")
    steps = held.select("customer_id", "policy_id", F.lag("period").over(w).alias("prev"), "period")
    gap = dates.months_crossed(F.col("prev"), F.col("period")) - 1
    gaps = steps.where(F.col("prev").isNotNull()).select(
        "customer_id", "policy_id", "prev", "period", gap.cast("int").alias("gap_months")
    ).where(F.col("gap_months") > 0)
    missing = F.sequence(
        F.add_months("prev", 1), F.add_months("period", -1), F.expr("INTERVAL 1 MONTH")
    )
    return gaps.select(
        "customer_id", "policy_id", F.explode(missing).alias("missing_period"), "gap_months"
    )


def start_date_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Policies whose stated start date changes across their eligible snapshots."""
    eligible = Panel(spark, root).eligible
    start = F.col("start_date")
    first = F.min(F.struct(F.col("period"), start.isNull().alias("missing"), start.alias("start")))
    return (
        eligible.groupBy("customer_id", "policy_id")
        .agg(
            F.count_distinct(start).alias("start_dates"),
            first["start"].alias("anchor_date"),
            F.min(start).alias("min_start_date"),
            F.max(start).alias("max_start_date"),
            F.count_if(start.isNull()).alias("null_rows"),
        )
        .where(F.col("start_dates") >= 2)
    )


def late_snapshot_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot month: rows loaded after the window (15th of the next month) and how late."""
    snaps = Tables(spark, root).policy_snapshots
    close = F.date_add(F.add_months("period", 1), 14).cast("timestamp_ntz")
    late = F.col("loaded_at") >= close
    per = snaps.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.col("loaded_at"))).alias("latest"),
    )
    delay = F.floor(F.expr("timestampdiff(SECOND, cast(date_add(add_months(period, 1), 14) as timestamp_ntz), latest)") / 86400)
    return per.select(
        "period",
        "rows",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        delay.cast("int").alias("max_delay_days"),
    )


def product_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Codes seen in the snapshots against the catalog, including near misses on spacing."""
    t = Tables(spark, root)
    per_code = t.policy_snapshots.groupBy("product_code").agg(F.count(F.lit(1)).alias("rows"))
    catalog = t.products.select(F.col("product_code").alias("c"), F.col("family").alias("f"))
    exact = per_code.join(catalog, per_code["product_code"] == catalog["c"], "left")
    trimmed = catalog.select(F.col("c").alias("tc"))
    both = exact.join(trimmed, F.trim(exact["product_code"]) == trimmed["tc"], "left")
    return both.groupBy("product_code", "rows").agg(
        F.max(F.col("c").isNotNull()).alias("in_catalog"),
        F.max("f").alias("family"),
        F.max(F.col("tc").isNotNull()).alias("trimmed_in_catalog"),
    )


def request_retries(spark: SparkSession, root: str) -> DataFrame:
    """Client requests that arrived more than once, and whether retries repeat the payload."""
    reqs = Tables(spark, root).scoring_requests
    digest = F.sha2(F.col("payload"), 256)
    return (
        reqs.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            (F.count_distinct(digest) == 1).alias("same_payload"),
        )
        .where(F.col("messages") >= 2)
    )


def multi_policy_customers(spark: SparkSession, root: str) -> DataFrame:
    """Holders with several eligible policies."""
    eligible = Panel(spark, root).eligible.where(F.col("customer_id").isNotNull())
    return (
        eligible.groupBy("customer_id")
        .agg(
            F.count_distinct("policy_id").alias("policies"),
            F.count_distinct("family").alias("families"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .where(F.col("policies") >= 2)
    )


def active_policies_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Policies, holders and new policies in force per month and family."""
    months = Panel(spark, root).months
    w = Window.partitionBy("customer_id", "policy_id", "family")
    flagged = months.select(
        "period", "family", "customer_id", (F.min("period").over(w) == F.col("period")).alias("is_new")
    )
    return flagged.groupBy("period", "family").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if("is_new").alias("new_policies"),
    )


def approx_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct holders per month and family (HyperLogLog++, 1% standard error)."""
    months = Panel(spark, root).months
    return months.groupBy("period", "family").agg(
        F.approx_count_distinct("customer_id", rsd=0.01).alias("customers_estimate")
    )
