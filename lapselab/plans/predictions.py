"""Jobs over the stored prediction table: cleaning, serving, backtests and monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, SCORING_RUN_MONTH, TRAINING_RUN_MONTH
from lapselab.functions.dates import timestamp_literal
from lapselab.functions.scores import is_missing, score_band, threshold_label
from lapselab.operators import metrics, renewals
from lapselab.operators.asof import asof_join
from lapselab.plans.panel import Panel
from lapselab.session import new_workspace
from lapselab.sinks import predictions as sink
from lapselab.sinks.tables import write_table
from lapselab.sources.tables import Tables

SCORE_KEYS = ["event_date", "customer_id", "policy_id", "target"]
BACKTEST_LABEL_MONTH = dt.date(2021, 6, 1)


def dedupe_scores(scores: DataFrame) -> DataFrame:
    """One row per (event_date, customer, policy, target): the latest run, with copies."""
    latest = F.max_by(F.struct("scored_at", "model_version", "score"), F.col("scored_at"))
    return scores.groupBy(*SCORE_KEYS).agg(latest.alias("r"), F.count(F.lit(1)).alias("copies")).select(
        "event_date",
        F.col("r.scored_at").alias("scored_at"),
        "customer_id",
        "policy_id",
        F.col("r.model_version").alias("model_version"),
        "target",
        F.col("r.score").alias("score"),
        "copies",
    )


def prediction_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The prediction table reduced to the latest run per month, policy and target."""
    return dedupe_scores(Tables(spark, root).prior_scores)


def latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Current score of every scored policy and target: newest month's latest run."""
    deduped = dedupe_scores(Tables(spark, root).prior_scores)
    newest = F.max_by(F.struct("event_date", "scored_at", "model_version", "score"), F.col("event_date"))
    return deduped.groupBy("customer_id", "policy_id", "target").agg(newest.alias("r")).select(
        "customer_id",
        "policy_id",
        "target",
        "r.event_date",
        "r.scored_at",
        "r.model_version",
        "r.score",
    )


def matched_outcomes(spark: SparkSession, root: str, label_month: dt.date = BACKTEST_LABEL_MONTH) -> DataFrame:
    """Stored scores matched to the first renewal outcome on or after their run month.

    Labels are those of a run at ``label_month``; scores without such a renewal are left out.
    """
    deduped = dedupe_scores(Tables(spark, root).prior_scores).where(F.col("score").isNotNull())
    scores = deduped.withColumn("family", F.upper(F.regexp_replace("target", "^churn_", "")))
    labels = Panel(spark, root).labels_long(label_month).select(
        "customer_id", "policy_id", "family", F.col("event_date").alias("label_date"), "churned"
    )
    joined = asof_join(
        scores, labels, ["customer_id", "policy_id", "family"], "event_date", "label_date", ["churned"],
        direction="forward", match_alias="outcome",
    )
    return joined.where(F.col("outcome").isNotNull()).select(
        *SCORE_KEYS, "score", F.col("outcome.churned").alias("label")
    )


def prediction_backtest_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of stored scores against realised renewal outcomes, per target and run month."""
    m = matched_outcomes(spark, root)
    return metrics.grouped_auc(m, ["target", "event_date"], "label", "score").select(
        "target", "event_date", "rows", F.col("positives").alias("churned"), "auc"
    )


def threshold_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Hits and misses of stored scores at the 0.5 cutoff, per target and run month."""
    m = matched_outcomes(spark, root).withColumn("pred", threshold_label(F.col("score"), DEFAULT.cutoff))

    def cell(p: int, y: int):
        return F.count_if((F.col("pred") == p) & (F.col("label") == y))

    return m.groupBy("target", "event_date").agg(
        cell(1, 1).alias("tp"), cell(1, 0).alias("fp"), cell(0, 0).alias("tn"), cell(0, 1).alias("fn")
    )


def score_lift_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per score decile against the overall rate, per target and run month."""
    m = matched_outcomes(spark, root)
    g = ["target", "event_date"]
    order = [F.col("score").desc(), F.col("policy_id").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    sizes = m.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("group_churned"))
    ranked = metrics.running_total(m, g, order, F.lit(1), "r").join(sizes, g)
    decile = (1 + F.floor(10 * (F.col("r") - 1) / F.col("n"))).cast("int")
    out = ranked.groupBy(*g, decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("long").alias("churned"),
        F.first("n").alias("n"),
        F.first("group_churned").alias("group_churned"),
    )
    rate = F.col("churned") / F.col("rows")
    base = F.col("group_churned") / F.col("n")
    return out.select(
        *g, "decile", "rows", "churned", rate.alias("churn_rate"),
        F.when(F.col("group_churned") > 0, rate / base).alias("lift"),
    )


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean score against realised churn rate in fixed score bands, per target."""
    m = matched_outcomes(spark, root)
    return m.groupBy("target", score_band(F.col("score")).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"), F.avg("label").alias("churn_rate")
    )


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Level, spread and PSI shift of stored scores against the previous run month."""
    scores = dedupe_scores(Tables(spark, root).prior_scores).where(F.col("score").isNotNull())
    g = ["target", "event_date"]
    per_band = scores.groupBy(*g, score_band(F.col("score")).alias("band")).agg(F.count(F.lit(1)).alias("k"))
    months = scores.groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("score") > DEFAULT.cutoff).cast("double")).alias("share_above_cutoff"),
    )
    prev = F.lag("event_date").over(Window.partitionBy("target").orderBy("event_date"))
    months = months.withColumn("prev_date", prev)
    bands = months.select(*g, "rows", "prev_date", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("band"))
    shares = bands.join(per_band, [*g, "band"], "left").select(
        *g, "prev_date", "band", (F.coalesce(F.col("k"), F.lit(0)) / F.col("rows")).alias("share")
    )
    cur = shares.alias("a")
    old = shares.select("target", "event_date", "band", "share").alias("e")
    paired = cur.join(
        old,
        (F.col("a.target") == F.col("e.target"))
        & (F.col("a.prev_date") == F.col("e.event_date"))
        & (F.col("a.band") == F.col("e.band")),
        "left",
    )
    psi = paired.groupBy(F.col("a.target").alias("target"), F.col("a.event_date").alias("event_date")).agg(
        F.sum(metrics.psi_terms(F.col("a.share"), F.col("e.share"))).alias("psi"),
        F.max(F.col("e.event_date").isNotNull()).alias("has_prev"),
    )
    return months.join(psi, g).select(
        *g, "rows", "mean_score", "share_above_cutoff", F.when(F.col("has_prev"), F.col("psi")).alias("psi")
    )


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """10th, 50th and 90th percentile of stored scores (rank error at most 1/10,000 of n)."""
    scores = dedupe_scores(Tables(spark, root).prior_scores).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], 10000)
    return scores.groupBy("target", "event_date").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "target", "event_date", "rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def prediction_completeness(spark: SparkSession, root: str, run_month: dt.date = dt.date(2021, 5, 1)) -> DataFrame:
    """Scores missing from, or unexpected in, one run month of the prediction table."""
    panel = Panel(spark, root)
    target = F.concat(F.lit("churn_"), F.lower(F.col("family")))
    expected = (
        panel.histories.where(F.exists("renewals", lambda e: e >= F.lit(run_month)))
        .select("customer_id", "policy_id", target.alias("target"))
        .distinct()
        .alias("x")
    )
    stored = (
        panel.tables.prior_scores.where(F.col("event_date") == F.lit(run_month))
        .select("customer_id", "policy_id", "target")
        .distinct()
        .alias("s")
    )
    keys = ["customer_id", "policy_id", "target"]
    cond = [F.col(f"x.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    both = expected.withColumn("in_x", F.lit(True)).alias("x").join(
        stored.withColumn("in_s", F.lit(True)).alias("s"), cond, "full_outer"
    )
    status = F.when(F.col("in_s").isNull(), "missing").when(F.col("in_x").isNull(), "unexpected")
    return both.where(status.isNotNull()).select(
        *[F.coalesce(F.col(f"x.{k}"), F.col(f"s.{k}")).alias(k) for k in keys], status.alias("status")
    )


def cohort_score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each run month's scoring cohort that received a stored score, per family."""
    panel = Panel(spark, root)
    scores = panel.tables.prior_scores
    run_months = sorted(r[0] for r in scores.select("event_date").distinct().collect())  # one per calendar month
    due = F.filter(F.array(*map(F.lit, run_months)).cast("array<date>"), lambda m: m <= F.array_max("renewals"))
    cohort = panel.histories.select(*renewals.FAMILY_KEYS, F.explode(due).alias("run_month")).withColumn(
        "target", F.concat(F.lit("churn_"), F.lower("family"))
    )
    scored = (
        scores.where(~is_missing(F.col("score"), True))
        .select(F.col("event_date").alias("run_month"), "customer_id", "policy_id", "target", F.lit(1).alias("scored"))
        .distinct()
    )
    same = [cohort[k].eqNullSafe(scored[k]) for k in ("run_month", "customer_id", "policy_id", "target")]
    return (
        cohort.join(scored, same, "left")
        .groupBy(cohort["run_month"], "family")
        .agg(F.count(F.lit(1)).alias("cohort"), F.count("scored").alias("scored"))
        .withColumn("coverage", F.col("scored") / F.col("cohort"))
    )


def renewals_due(spark: SparkSession, root: str, run_month: dt.date = SCORING_RUN_MONTH, months: int = 3) -> DataFrame:
    """Policies held last month that renew within ``months`` months, with their current churn score."""
    start = F.lit(run_month)
    last_month = F.add_months(start, -1)
    in_force = Panel(spark, root).histories.where(F.exists("months", lambda m: F.trunc(m, "month") == last_month))
    due = renewals.labels_long(in_force, None).where(
        (F.col("event_date") >= start) & (F.col("event_date") < F.add_months(start, months))
    )
    due = due.select(
        *renewals.FAMILY_KEYS, "event_date", "policy_year", F.concat(F.lit("churn_"), F.lower("family")).alias("target")
    )
    current = latest_scores(spark, root).withColumnRenamed("event_date", "score_month")
    score = F.col("score")
    at_risk = F.when(~is_missing(score, True), threshold_label(score, DEFAULT.cutoff))
    return due.join(current, [due[k].eqNullSafe(current[k]) for k in ("customer_id", "policy_id", "target")], "left").select(
        *[due[k] for k in renewals.FAMILY_KEYS], "event_date", "policy_year", "score", "score_month", "model_version",
        at_risk.alias("at_risk"),
    )


def save_predictions(spark: SparkSession, root: str, run_month: dt.date = dt.date(2021, 3, 1)) -> DataFrame:
    """Replace one run month of a copy of the prediction table with a new batch.

    The batch scores every (customer, policy, target) of the previous month with
    0.5 under version 0.3.0; it is materialised before the month is replaced.
    """
    prior = Tables(spark, root).prior_scores
    table = sink.PredictionTable(spark, new_workspace(spark, "predictions"))
    table.create_from(prior)
    table.replace_month(run_month, even_scores(prior, run_month))
    return table.read()


def even_scores(prior: DataFrame, run_month: dt.date) -> DataFrame:
    """A batch for ``run_month`` that gives everything scored in February 2021 the score 0.5."""
    return (
        prior.where(F.col("event_date") == F.lit(dt.date(2021, 2, 1)))
        .select("customer_id", "policy_id", "target")
        .distinct()
        .select(
            F.lit(run_month).alias("event_date"),
            timestamp_literal(dt.datetime(2021, 3, 20)).alias("scored_at"),
            "customer_id",
            "policy_id",
            F.lit("0.3.0").alias("model_version"),
            "target",
            F.lit(0.5).alias("score"),
        )
    )


def prediction_versions(spark: SparkSession, root: str, corrected: dt.date = dt.date(2021, 3, 1)) -> DataFrame:
    """What each version of the prediction table holds, month by month.

    Every run month of the stored scores is published as a version of its own, in order; a
    last run then replaces the month ``corrected``.  All versions are read back afterwards.
    """
    prior = Tables(spark, root).prior_scores
    work = new_workspace(spark, "prediction-versions")
    clean = write_table(dedupe_scores(prior).select(*sink.COLUMNS), f"{work}/scores", ["event_date"])
    table = sink.PredictionTable(spark, f"{work}/table")
    for month in sorted(r[0] for r in clean.select("event_date").distinct().collect()):
        table.replace_month(month, clean.where(F.col("event_date") == F.lit(month)))
    table.replace_month(corrected, even_scores(prior, corrected))
    versions = table.versions()
    held = None
    for version in versions:
        one = table.read(version).groupBy("event_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~is_missing(F.col("score"), True)).alias("scored"),
            F.max("scored_at").alias("last_scored_at"),
        )
        one = one.select(F.lit(version).alias("version"), "*", F.lit(version == versions[-1]).alias("current"))
        held = one if held is None else held.unionByName(one)
    return held


def calibrate(scores: DataFrame, outcomes: DataFrame, store: str) -> DataFrame:
    """``scores`` with ``calibrated``: the churn observed at such a score, never falling as scores rise.

    Fitted for each target on ``outcomes`` (target, score, 0/1 label).  Equal scores are folded
    into one weighted point first; these points are stored under ``store``.  A missing score or
    a target without outcomes gives NULL.
    """
    points = outcomes.where(~is_missing(F.col("score"), True)).groupBy("target", "score")
    points = write_table(points.agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")), store)
    targets = [r[0] for r in points.select("target").distinct().collect()]
    usable = ~is_missing(F.col("score"), True)
    out = scores.where(~F.coalesce(F.col("target").isin(targets), F.lit(False))).withColumn("calibrated", F.lit(None).cast("double"))
    for target in targets:
        fit = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(points.where(F.col("target") == target))
        rows = scores.where(F.col("target") == target).withColumn("given", F.when(usable, F.col("score")).otherwise(0.0))
        found = fit.setFeaturesCol("given").setPredictionCol("fitted").transform(rows)
        out = out.unionByName(found.select(*scores.columns, F.when(usable, F.col("fitted")).alias("calibrated")))
    return out


def recalibrated_scores(spark: SparkSession, root: str, month: dt.date = TRAINING_RUN_MONTH) -> DataFrame:
    """The scores of ``month`` as churn probabilities, learned from earlier scores and their outcomes."""
    newest = dedupe_scores(Tables(spark, root).prior_scores).where(F.col("event_date") == F.lit(month))
    outcomes = matched_outcomes(spark, root, month)
    return calibrate(newest.select("customer_id", "policy_id", "target", "score"), outcomes, new_workspace(spark, "calibration"))
