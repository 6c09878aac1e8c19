"""Scoring jobs: per-family scores of the cohort, record scoring, model round trip, full jobs."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.config import SCORING_RUN_MONTH, SCORING_RUN_TIME
from lapselab.functions.dates import timestamp_literal
from lapselab.ml import training as ml
from lapselab.ml.reasons import explained
from lapselab.operators import features as feat
from lapselab.operators import metrics, profiling
from lapselab.plans import profiles as reports
from lapselab.plans.features import COHORT_KEYS
from lapselab.plans.intake import parsed_requests
from lapselab.plans.modeling import side_by_side, training_context
from lapselab.session import lasting_folder, new_workspace
from lapselab.sinks.predictions import PredictionTable
from lapselab.sources.schemas import ALL_FEATURES, NUMERIC_FEATURES, STRING_FEATURES
from lapselab.sources.tables import Tables


def model_rows(rows: DataFrame) -> DataFrame:
    """Adds the split/target placeholders the fitted preprocessing expects."""
    cols = [c for c in rows.columns if c not in ("split", "target")]
    return rows.select(F.lit("SCORE").alias("split"), F.lit(None).cast("long").alias("target"), *cols)


def scores_by_product(cohort: DataFrame, models: dict[str, ml.FamilyModel]) -> DataFrame:
    """Each cohort row with its family mask replaced by that family model's score.

    Rows are split by which mask is 1 (masks are disjoint per cohort row), each
    part is scored by its own model only, and the parts are stacked again; rows
    with no mask set pass through.  Mask 0 stays 0, NULL stays NULL.
    """
    targets = list(models)
    base = [c for c in cohort.columns if c not in targets]
    parts = []
    for t, model in models.items():
        due = model_rows(cohort.where(F.col(t) == 1))
        scored = model.score(due, "__score", keep=[*base, *targets])
        parts.append(scored.select(*base, *[(F.col("__score") if u == t else F.col(u).cast("double")).alias(u) for u in targets]))
    none_set = None
    for t in targets:
        cond = F.coalesce(F.col(t) != 1, F.lit(True))
        none_set = cond if none_set is None else none_set & cond
    parts.append(cohort.where(none_set).select(*base, *[F.col(u).cast("double").alias(u) for u in targets]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Scoring cohort of 2021-06 with each family mask replaced by its model's score."""
    ctx = training_context(spark, root)
    cohort = ctx.store.stored_cohort()
    scored = scores_by_product(cohort, ctx.models())
    return feat.to_maps(
        scored.withColumn("model_version", F.lit(ctx.cfg.model_version)),
        [*COHORT_KEYS, "model_version", *ctx.cfg.targets],
    )


def score_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every score of the 2021-06 cohort with what each feature added to its log-odds, and the three main reasons."""
    ctx = training_context(spark, root)
    cohort = ctx.store.stored_cohort()
    keys = ["customer_id", "policy_id", "family"]
    parts = [explained(m, model_rows(cohort.where(F.col(t) == 1)), keys) for t, m in ctx.models().items()]
    return reduce(DataFrame.unionByName, parts)


def record_scoring(spark: SparkSession, root: str, target: str = "churn_network") -> DataFrame:
    """Churn probability of every parsed request record from one family's stored model."""
    ctx = training_context(spark, root)
    model = ctx.model(target)
    records, _ = parsed_requests(spark, root)
    rows = records.select(
        F.lit("SCORE").alias("split"), F.lit(None).cast("long").alias("target"),
        F.lit(None).cast("date").alias("event_date"), F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("policy_id"), "message_id", "record_index", *ALL_FEATURES,
    )
    return model.score(rows, keep=["message_id", "record_index"])


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Each family bundle saved under <root>/<target>/<version>, reloaded, scoring TEST rows again."""
    ctx = training_context(spark, root)
    store = new_workspace(spark, "model-bundles")
    parts = []
    for t in ctx.cfg.targets:
        model = ctx.fitted(t)
        path = os.path.join(store, t, ctx.cfg.model_version)
        model.pipeline.write().overwrite().save(path)
        reloaded = ml.load_family_model(path, t)
        test = ctx.training_set(t).where(F.col("split") == "TEST")
        keys = ["event_date", "customer_id", "policy_id"]
        before = model.score(test, "score_before", keep=keys)
        after = reloaded.score(test, "score_after", keep=keys)
        joined = before.join(after, [before[k].eqNullSafe(after[k]) for k in keys])
        parts.append(joined.select(F.lit(t).alias("target_name"), *[before[k] for k in keys], "score_before", "score_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def training_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Trains and evaluates one model per family; stores sets, models, metrics and importance.

    The tables lie under ``base``, by default a lasting folder for ``root``; a later run replaces them.
    """
    ctx = training_context(spark, root)
    out_dir = base or lasting_folder(spark, root, "training")
    models = ctx.fit_all()

    def evaluated(t: str) -> tuple:
        data = ctx.training_set(t)
        counts = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
        test = data.where(F.col("split") == "TEST")
        scored = models[t].score(test, keep=["target"])
        auc = metrics.grouped_auc(scored.withColumn("g", F.lit(1)), ["g"], "target", "score").collect()
        data.write.mode("overwrite").parquet(os.path.join(out_dir, "training_sets", t))
        reports.store_reports(spark, reports.training_report(data), os.path.join(out_dir, "reports", t))
        return (t, counts.get("TRAIN", 0), counts.get("VALIDATE", 0), counts.get("TEST", 0),
                auc[0]["auc"] if auc else None, ctx.cfg.model_version, float(ctx.cfg.cutoff))

    rows = side_by_side(evaluated, ctx.cfg.targets)
    importance = [(t, n, s) for t, model in models.items() for n, s in model.importance()]
    result = spark.createDataFrame(
        rows, "target string, n_train bigint, n_validate bigint, n_test bigint, test_auc double, model_version string, cutoff double"
    )
    result.write.mode("overwrite").parquet(os.path.join(out_dir, "metrics"))
    spark.createDataFrame(importance, "target string, feature string, gain_share double").write.mode("overwrite").parquet(
        os.path.join(out_dir, "feature_importance")
    )
    return spark.read.parquet(os.path.join(out_dir, "metrics"))


def scoring_job(
    spark: SparkSession,
    root: str,
    run_month: dt.date = SCORING_RUN_MONTH,
    run_time: dt.datetime = SCORING_RUN_TIME,
) -> DataFrame:
    """Scores the run month's cohort with each stored family model and replaces that month.

    The prediction table starts as a copy of the stored one; per target the model
    bundle comes from the model store, the raw and preprocessed inputs are
    profiled (sketch-based statistics, which stay cheap on large cohorts), and the
    scores of all targets replace the run month in one partition write.
    """
    ctx = training_context(spark, root)
    version = ctx.cfg.model_version
    work = new_workspace(spark, "scoring-run")
    table = PredictionTable(spark, os.path.join(work, "predictions"))
    table.create_from(Tables(spark, root).prior_scores)
    cohort = ctx.store.stored_cohort(run_month, run_time)
    batches = []
    for t, model in ctx.models().items():
        due = model_rows(cohort.where(F.col(t) == 1))
        raw_profile = profiling.profile_columns(due, list(NUMERIC_FEATURES), list(STRING_FEATURES), exact=False)
        raw_profile.write.mode("overwrite").parquet(os.path.join(work, "reports", t, version, "raw"))
        pre = ml.preprocessed_features(model.preprocessing, due)
        pre_profile = profiling.profile_columns(pre, list(ALL_FEATURES), [], exact=False)
        pre_profile.write.mode("overwrite").parquet(os.path.join(work, "reports", t, version, "preprocessed"))
        scored = model.score(due, keep=["customer_id", "policy_id"])
        batches.append(scored.select(
            F.lit(run_month).alias("event_date"), timestamp_literal(run_time).alias("scored_at"),
            "customer_id", "policy_id", F.lit(version).alias("model_version"), F.lit(t).alias("target"), "score",
        ))
    batch = batches[0]
    for b in batches[1:]:
        batch = batch.unionByName(b)
    table.replace_month(run_month, batch)
    return table.read()


def prediction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scored cohort rows in the prediction table's long form, one row per scored target."""
    ctx = training_context(spark, root)
    cohort = ctx.store.stored_cohort()
    wide = scores_by_product(cohort, ctx.models()).withColumn("model_version", F.lit(ctx.cfg.model_version))
    targets = list(ctx.cfg.targets)
    long = wide.unpivot(["event_date", "scored_at", "customer_id", "policy_id", "model_version"], targets, "target", "score")
    return long.where(F.col("score").isNotNull()).select(
        "event_date", "scored_at", "customer_id", "policy_id", "model_version", "target", "score"
    )
