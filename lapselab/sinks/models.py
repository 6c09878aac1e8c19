"""Stored models by target and version, with the version of each target that is in use."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lapselab.ml.training import FamilyModel, load_family_model
from lapselab.session import path_exists


class ModelRegistry:
    """Models under ``<path>/models/<target>/<version>``, and a log of what was published.

    A publication only adds to the log, so a run that stops beforehand leaves every
    target's model in use as it was.  One run publishes at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log = os.path.join(path, "published")

    def model_path(self, target: str, version: str) -> str:
        return os.path.join(self.path, "models", target, version)

    def save(self, model: FamilyModel, version: str) -> None:
        model.pipeline.write().overwrite().save(self.model_path(model.target, version))

    def published(self) -> dict[str, str]:
        """The version in use of each target that has one."""
        if not path_exists(self.spark, os.path.join(self.log, "_SUCCESS")):
            return {}
        newest = self.spark.read.parquet(self.log).groupBy("target").agg(F.max_by("version", "publication").alias("version"))
        return {r["target"]: r["version"] for r in newest.collect()}

    def publish(self, versions: dict[str, str]) -> None:
        """Put a version of each given target in use, all at once."""
        known = path_exists(self.spark, os.path.join(self.log, "_SUCCESS"))
        last = self.spark.read.parquet(self.log).agg(F.max("publication")).first()[0] if known else 0
        rows = [(last + 1, target, version) for target, version in versions.items()]
        log = self.spark.createDataFrame(rows, "publication bigint, target string, version string")
        log.coalesce(1).write.mode("append").parquet(self.log)

    def load(self, target: str, version: str | None = None) -> FamilyModel:
        """A stored model, by default the one in use."""
        return load_family_model(self.model_path(target, version or self.published()[target]), target)
