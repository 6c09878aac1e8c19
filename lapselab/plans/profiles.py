"""Data reports: column profiles, distributions, TRAIN/TEST comparison, target rates, drift."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.config import DEFAULT
from lapselab.operators import profiling
from lapselab.operators.pairs import pair_associations
from lapselab.plans.features import FeatureStore
from lapselab.plans.modeling import side_by_side, training_context
from lapselab.session import lasting_folder
from lapselab.sources.schemas import NUMERIC_FEATURES, STRING_FEATURES

NUM, STR = list(NUMERIC_FEATURES), list(STRING_FEATURES)
REPORT_TARGET = "churn_network"


def _scoring_input(spark: SparkSession, root: str) -> DataFrame:
    return FeatureStore(spark, root).stored_cohort()


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every feature column of the scoring input."""
    return profiling.profile_columns(_scoring_input(spark, root), NUM, STR, exact=True)


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """The column profile with approximate distinct counts and quartiles, for large inputs."""
    return profiling.profile_columns(_scoring_input(spark, root), NUM, STR, exact=False)


def profile_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Top values of string features and 10-bin histograms of numeric features of the scoring input."""
    return profiling.distributions(_scoring_input(spark, root), NUM, STR)


def _training_set(spark: SparkSession, root: str, target: str = REPORT_TARGET) -> DataFrame:
    return training_context(spark, root).training_set(target)


def profile_compare(spark: SparkSession, root: str) -> DataFrame:
    """TRAIN against TEST shares per bucket of every feature, buckets defined by TRAIN."""
    rows = _training_set(spark, root)
    train, test = rows.where(F.col("split") == "TRAIN"), rows.where(F.col("split") == "TEST")
    return profiling.compare(train, test, NUM, STR)


def profile_target(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per bucket of every feature on TRAIN rows."""
    train = _training_set(spark, root).where(F.col("split") == "TRAIN")
    return profiling.target_rates(train, NUM, STR, "target")


def profile_associations(spark: SparkSession, root: str) -> DataFrame:
    """Association of each feature with the churn target on TRAIN rows."""
    train = _training_set(spark, root).where(F.col("split") == "TRAIN")
    return profiling.associations(train, NUM, STR, "target")


def feature_pair_associations(
    spark: SparkSession, root: str, pairs: list[tuple[str, str]] | None = None
) -> DataFrame:
    """How strongly features go together on TRAIN rows, for the given pairs or for all."""
    train = _training_set(spark, root).where(F.col("split") == "TRAIN")
    return pair_associations(train, NUM, STR, pairs)


def feature_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """PSI of each feature between TRAIN rows and the current scoring cohort of the family."""
    train = _training_set(spark, root).where(F.col("split") == "TRAIN")
    actual = training_context(spark, root).store.stored_cohort().where(F.col(REPORT_TARGET) == 1)
    return profiling.psi(train, actual, NUM, STR)


def training_report(rows: DataFrame) -> dict[str, DataFrame]:
    """The tables that describe a training set: its columns, TRAIN against TEST, and the target."""
    train, test = rows.where(F.col("split") == "TRAIN"), rows.where(F.col("split") == "TEST")
    return {
        "columns": profiling.profile_columns(rows, NUM, STR),
        "distributions": profiling.distributions(rows, NUM, STR),
        "compare": profiling.compare(train, test, NUM, STR),
        "target": profiling.target_rates(train, NUM, STR, "target"),
        "associations": profiling.associations(train, NUM, STR, "target"),
    }


def store_reports(spark: SparkSession, parts: dict[str, DataFrame], location: str) -> DataFrame:
    """Writes each report table under ``location`` and returns (part, rows)."""

    def stored(part: str) -> tuple[str, int]:
        path = os.path.join(location, part)
        parts[part].write.mode("overwrite").parquet(path)
        return part, spark.read.parquet(path).count()

    out = side_by_side(stored, list(parts))
    return spark.createDataFrame(out, "part string, rows bigint")


def report_location(spark: SparkSession, root: str, target: str, version: str = DEFAULT.model_version, base: str | None = None) -> str:
    """Where ``profile_report`` stores the report of a target; ``base`` is as given there."""
    return os.path.join(base or lasting_folder(spark, root, "reports"), target, version)


def profile_report(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stores the data report of each family and returns the rows of each part.

    ``report_location`` tells where a target's report is.  A later run replaces it.
    """
    from lapselab.ml import training as ml

    ctx = training_context(spark, root)
    scoring = ctx.store.stored_cohort()
    models = ctx.models()

    def report(t: str) -> DataFrame:
        rows = ctx.training_set(t)
        due = scoring.where(F.col(t) == 1).select(
            F.lit("SCORE").alias("split"), F.lit(None).cast("long").alias("target"),
            "event_date", "customer_id", "policy_id", *NUM, *STR,
        )
        pre = ml.preprocessed_features(models[t].preprocessing, due)
        parts = training_report(rows) | {
            "scoring_raw": profiling.profile_columns(due, NUM, STR),
            "scoring_preprocessed": profiling.profile_columns(pre, NUM + STR, []),
        }
        location = report_location(spark, root, t, ctx.cfg.model_version, base)
        return store_reports(spark, parts, location).withColumn("target", F.lit(t))

    results = side_by_side(report, ctx.cfg.targets)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("target", "part", "rows")
