"""Erase customers whose policies ended long ago."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.session import new_workspace
from lapselab.sinks.tables import write_table
from lapselab.sources.tables import read_table

CUSTOMER_TABLES = ("policy_snapshots", "policy_features", "person_features", "prior_scores")


def erase(rows: DataFrame, due: DataFrame, path: str) -> tuple[int, int, int, int]:
    """Write ``rows`` without the customers in ``due``, and check that none of them is left.

    Returns the rows before, the customers erased, their rows, and the rows written.  Rows
    without a customer stay.
    """
    before = rows.count()
    gone = rows.join(due, "customer_id", "left_semi").agg(F.count_distinct("customer_id"), F.count(F.lit(1))).first()
    kept = write_table(rows.join(due, "customer_id", "left_anti").select(*rows.columns), path)
    if left := kept.join(due, "customer_id", "left_semi").count():
        raise RuntimeError(f"{left} rows of erased customers are left in {path}")
    return before, gone[0], gone[1], kept.count()


def customer_erasure(
    spark: SparkSession, root: str, limit: dt.date = dt.date(2018, 6, 1), out: str | None = None
) -> DataFrame:
    """Tables without customers whose last policy month lies before ``limit``, and what was erased.

    The tables are written under ``out``; the given ones stay as they are.
    """
    out = out or new_workspace(spark, "retained-customers")
    last = read_table(spark, root, "policy_snapshots").where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("period").alias("last"))
    due = write_table(last.where(F.col("last") < F.lit(limit)).select("customer_id"), os.path.join(out, "due"))
    found = [(t, *erase(read_table(spark, root, t), due, os.path.join(out, f"{t}.parquet"))) for t in CUSTOMER_TABLES]
    return spark.createDataFrame(found, "table_name string, rows_before bigint, customers bigint, erased bigint, kept bigint")


CUSTOMER_ERASURE = """WITH due AS (
  SELECT customer_id FROM policy_snapshots WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING max(period) < DATE '2018-06-01'
),
held AS (
  SELECT 'policy_snapshots' AS table_name, customer_id FROM policy_snapshots
  UNION ALL SELECT 'policy_features', customer_id FROM policy_features
  UNION ALL SELECT 'person_features', customer_id FROM person_features
  UNION ALL SELECT 'prior_scores', customer_id FROM prior_scores
)
SELECT table_name, count(*) AS rows_before, count(DISTINCT d.customer_id) AS customers, count(d.customer_id) AS erased,
  count(*) - count(d.customer_id) AS kept
FROM held h LEFT JOIN due d ON h.customer_id = d.customer_id GROUP BY table_name"""
