"""Corpus tables, their columns, and numbering of rows spread over many tasks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapselab.session import new_workspace, shared_dir

# Rows of one group are numbered in this many slices, so that no group meets in one task.
SLICES = 4096


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Later steps then read the table instead of computing it again, also after an
    executor is lost.
    """
    shared_dir(df.sparkSession)
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slice_of(*columns: str) -> F.Column:
    """A slice number from 0 to SLICES - 1, even and repeatable for distinct values."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLICES)).cast("int")


def numbered(df: DataFrame, group: list[str], within: str, order: list[str], to: str) -> DataFrame:
    """Number the rows of each group from 0 in order of (``within``, ``order``), in column ``to``.

    ``within`` is a slice column that splits every group evenly.  Only the counts of
    the slices are summed up per group; the rows themselves are numbered slice by slice.
    The group columns must not be null.  ``df`` is read twice, so its rows have to be
    repeatable (a table, or columns computed from one).
    """
    keys = [*group, within]
    ahead = Window.partitionBy(*group).orderBy(within).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.join(starts, keys).withColumn(to, F.col("_start") + place - 1).drop("_start")


def sampled(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, drawn evenly and repeatably; all if there are no more."""
    return df.sample(min(1.0, rows / max(df.count(), 1)), seed=0)
