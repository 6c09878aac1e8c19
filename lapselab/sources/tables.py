"""Read the raw tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapselab.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a raw table with its declared schema (no inference, pushdown kept)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
