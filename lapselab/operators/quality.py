"""Defect counts of the raw snapshot extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_ROW = ["period", "customer_id", "policy_id", "start_date", "product_code", "member_type"]


def duplicate_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows delivered more than once, with copies and distinct load times."""
    per_load = snapshots.groupBy(*SNAPSHOT_ROW, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_load.groupBy(*SNAPSHOT_ROW)
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("loads"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
    )
