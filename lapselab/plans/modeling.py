"""Training-set export, preprocessing, per-family models and their diagnostics.

A ``Training`` context builds the enriched label table once, stores it, and
derives every target's training set and model from the stored copy, so the
features are computed once for all four targets.  Contexts are kept per Spark
application and data folder, so jobs in one session share fitted models.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from functools import cached_property
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, SCORING_RUN_MONTH, SCORING_RUN_TIME, TRAINING_RUN_MONTH, ChurnConfig
from lapselab.functions.dates import check_date
from lapselab.functions.scores import threshold_label
from lapselab.ml import training as ml
from lapselab.operators import features as feat
from lapselab.operators import metrics
from lapselab.plans.features import COHORT_KEYS, LABEL_KEYS, FeatureStore
from lapselab.plans.labels import with_split
from lapselab.session import files_fingerprint, lasting_folder, new_workspace, path_exists, shared_dir
from lapselab.sinks.tables import write_table
from lapselab.sources.schemas import ALL_FEATURES, STRING_FEATURES
from lapselab.sources.tables import table_path

FITS_AT_ONCE = 8
TRAIN_COLUMNS = ["split", "target", "event_date", "customer_id", "policy_id"]


class Training:
    """Stored label features, training sets and fitted models of one data folder."""

    def __init__(
        self, spark: SparkSession, root: str, cfg: ChurnConfig = DEFAULT, run_month: dt.date = TRAINING_RUN_MONTH
    ):
        self.spark = spark
        self.root = root
        self.run_month = run_month
        self.cfg = cfg
        self.store = FeatureStore(spark, root, cfg, store_histories=True)
        self.workspace = new_workspace(spark, "training")
        self._sets: dict[str, DataFrame] = {}
        self._models: dict[str, ml.FamilyModel] = {}
        self._fitted: dict[str, ml.FamilyModel] = {}

    @cached_property
    def labelled(self) -> DataFrame:
        """Enriched labels with split, stored once for all targets."""
        wide = with_split(self.store.labelled(self.run_month))
        cols = [*LABEL_KEYS, *self.cfg.targets, "split", *ALL_FEATURES]
        return write_table(wide.select(*cols), f"{self.workspace}/labelled")

    def training_set(self, target: str) -> DataFrame:
        """Rows with ``target`` set: split, target (0/1), keys, then one column per feature.

        Writing a target's table replaces that table only.
        """
        if target not in self._sets:
            rows = self.labelled.where(F.col(target).isNotNull()).select(
                "split", F.col(target).cast("long").alias("target"), "event_date", "customer_id", "policy_id",
                *ALL_FEATURES,
            )
            self._sets[target] = write_table(rows, f"{self.workspace}/training_sets/{target}")
        return self._sets[target]

    @cached_property
    def model_root(self) -> str:
        """Model store of this data folder, its content and the configuration, under the shared folder."""
        from lapselab import __version__

        key = repr((__version__, self.root, input_state(self.spark, self.root), self.run_month, self.cfg))
        digest = hashlib.sha1(key.encode()).hexdigest()[:16]
        return os.path.join(shared_dir(self.spark), "lapselab", "models", digest)

    def model_path(self, target: str) -> str:
        return os.path.join(self.model_root, target, self.cfg.model_version)

    def model(self, target: str) -> ml.FamilyModel:
        """The fitted bundle of ``target``: loaded from the model store, or fitted and stored."""
        if target not in self._models:
            path = self.model_path(target)
            if not path_exists(self.spark, os.path.join(f"{path}.complete", "_SUCCESS")):
                self.fit(target)
            self._models[target] = ml.load_family_model(path, target)
        return self._models[target]

    def fit(self, target: str) -> ml.FamilyModel:
        """Fits ``target`` anew and stores the bundle; a marker written last says that it is whole."""
        path = self.model_path(target)
        fitted = ml.fit_family_model(self.training_set(target), target, self.cfg)
        fitted.pipeline.write().overwrite().save(path)
        done = self.spark.createDataFrame([(self.cfg.model_version,)], "version string")
        done.write.mode("overwrite").parquet(f"{path}.complete")
        self._fitted[target] = fitted
        self._models.pop(target, None)
        return fitted

    def fitted(self, target: str) -> ml.FamilyModel:
        """The bundle as fitted in this session, never a reloaded one."""
        return self._fitted[target] if target in self._fitted else self.fit(target)

    def models(self) -> dict[str, ml.FamilyModel]:
        return self._side_by_side(self.model)

    def fit_all(self) -> dict[str, ml.FamilyModel]:
        """Every target fitted anew."""
        return self._side_by_side(self.fit)

    def _side_by_side(self, job: Callable[[str], ml.FamilyModel]) -> dict[str, ml.FamilyModel]:
        for t in self.cfg.targets:
            self.training_set(t)  # stored once, before the fits share it
        return dict(zip(self.cfg.targets, side_by_side(job, self.cfg.targets)))


def side_by_side(job: Callable, items: list) -> list:
    """Results of ``job`` for each item; up to FITS_AT_ONCE run at once.

    A boosting round is a small Spark job, so single fits leave most of a cluster idle.
    """
    with ThreadPool(min(len(items), FITS_AT_ONCE)) as pool:
        return pool.map(inheritable_thread_target(job), items)


def input_state(spark: SparkSession, root: str) -> tuple:
    """Fingerprint of all files of the tables that training reads."""
    names = ("products", "policy_snapshots", "policy_features", "person_features")
    return files_fingerprint(spark, [table_path(root, t) for t in names])


_CONTEXTS: dict[tuple, Training] = {}


def training_context(spark: SparkSession, root: str) -> Training:
    """The session's context for ``root``; changed input tables get a new one."""
    key = (spark.sparkContext.applicationId, root, input_state(spark, root))
    if key not in _CONTEXTS:
        _CONTEXTS[key] = Training(spark, root)
    return _CONTEXTS[key]


def exported_set(ctx: Training, target: str) -> DataFrame:
    """The training set of one target with its name and feature maps."""
    return feat.to_maps(ctx.training_set(target).withColumn("target_name", F.lit(target)), ["target_name", *TRAIN_COLUMNS])


def training_set_export(spark: SparkSession, root: str) -> DataFrame:
    """One stored training table per family target, returned stacked with feature maps."""
    ctx = training_context(spark, root)
    parts = [exported_set(ctx, t) for t in ctx.cfg.targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_categories(spark: SparkSession, root: str, target: str = "churn_network") -> DataFrame:
    """Category list learned on TRAIN rows of a training set after cleaning: (feature, value, index)."""
    ctx = training_context(spark, root)
    indexer = ml.fit_preprocessing(ctx.training_set(target), ctx.cfg).stages[-1]
    rows = []
    for name, labels in zip(STRING_FEATURES, indexer.labelsArray):
        rows += [(name, v, i, len(labels)) for i, v in enumerate(labels)]
    return spark.createDataFrame(rows, "feature string, value string, index int, n_categories int")


def fit_preprocessing(spark: SparkSession, root: str, target: str = "churn_network") -> DataFrame:
    """All rows of a training set after preprocessing fitted on its TRAIN rows."""
    ctx = training_context(spark, root)
    rows = ctx.training_set(target)
    pre = ml.preprocessed_features(ml.fit_preprocessing(rows, ctx.cfg), rows)
    return pre.select(*TRAIN_COLUMNS, feat.named_map(ALL_FEATURES, lambda n: F.col(n)).alias("features"))


def assemble_features(spark: SparkSession, root: str, target: str = "churn_network") -> DataFrame:
    """Learner input vectors of a training set, encoded as fitted on TRAIN (missing values kept apart)."""
    from pyspark.ml import PipelineModel

    ctx = training_context(spark, root)
    rows = ctx.training_set(target)
    assemble = PipelineModel(stages=[*ml.fit_preprocessing(rows, ctx.cfg).stages, *ml.assembler_stages()])
    return assemble.transform(rows).select(*TRAIN_COLUMNS, ml.FEATURES_COL)


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Scored TEST rows of every family model, with the 0.5 cutoff applied."""
    ctx = training_context(spark, root)
    parts = []
    for t, model in ctx.models().items():
        test = ctx.training_set(t).where(F.col("split") == "TEST")
        scored = model.score(test, keep=["event_date", "customer_id", "policy_id", "target"])
        parts.append(scored.select(
            F.lit(t).alias("target_name"), "event_date", "customer_id", "policy_id",
            F.col("target").alias("label"), "score", threshold_label(F.col("score"), ctx.cfg.cutoff).alias("predicted"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALIDATED_ROUNDS = (50, 100)


def validation_auc(spark: SparkSession, root: str) -> DataFrame:
    """VALIDATE AUC of each family model after 50 and after 100 rounds (no early stopping).

    A target without VALIDATE rows has 0 rows and no AUC.
    """
    ctx = training_context(spark, root)
    scored = None
    for t, model in ctx.models().items():
        valid = ctx.training_set(t).where(F.col("split") == "VALIDATE")
        for rounds in VALIDATED_ROUNDS:
            one = model.after_rounds(rounds).score(valid, keep=["target"])
            one = one.select("target", "score", F.lit(t).alias("target_name"), F.lit(rounds).alias("round"))
            scored = one if scored is None else scored.unionByName(one)
    return auc_of_each(scored, [(t, r) for t in ctx.cfg.targets for r in VALIDATED_ROUNDS])


def auc_of_each(scored: DataFrame, cases: list[tuple[str, int]]) -> DataFrame:
    """Rows and AUC of every (target_name, round) of ``cases``, also of those without rows."""
    found = metrics.grouped_auc(scored, ["target_name", "round"], "target", "score")
    every = scored.sparkSession.createDataFrame(cases, "target_name string, round int")
    return every.join(found, ["target_name", "round"], "left").select(
        "target_name", "round", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), F.col("auc").alias("validate_auc")
    )


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Every feature's share of total split gain per family model, ranked."""
    ctx = training_context(spark, root)
    rows = []
    for t, model in ctx.models().items():
        shares = model.importance()
        order = sorted(range(len(shares)), key=lambda i: (-shares[i][1], i))
        rank = {i: r + 1 for r, i in enumerate(order)}
        rows += [(t, name, share, rank[i]) for i, (name, share) in enumerate(shares)]
    return spark.createDataFrame(rows, "target_name string, feature string, gain_share double, rank int")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """TEST area under the ROC curve of each family model (ties count one half)."""
    scored = train_classifier(spark, root)
    return metrics.grouped_auc(scored, ["target_name"], "label", "score").select(
        "target_name", "rows", F.col("positives").alias("churned"), "auc"
    )


BACKTEST_CUTOFFS = (dt.date(2018, 5, 1), dt.date(2019, 5, 1), dt.date(2020, 5, 1))


def walk_forward_backtest(spark: SparkSession, root: str, cutoffs: tuple[dt.date, ...] = BACKTEST_CUTOFFS) -> DataFrame:
    """AUC of models trained on renewals checked before each cutoff, over the renewals of the year after it."""
    ctx = training_context(spark, root)
    checked = check_date(F.col("event_date"), ctx.cfg.check_offset_months)

    def test_model(case: tuple[dt.date, str]) -> tuple:
        cutoff, target = case
        start = F.lit(cutoff)
        due = (F.col("event_date") >= start) & (F.col("event_date") < F.add_months(start, 12))
        part = F.when(checked < start, "TRAIN").when(due, "TEST")
        rows = ctx.training_set(target).withColumn("split", part).where(F.col("split").isNotNull())
        counts = {(r["split"], r["target"]): r["count"] for r in rows.groupBy("split", "target").count().collect()}
        n = {s: [counts.get((s, label), 0) for label in (0, 1)] for s in ("TRAIN", "TEST")}
        auc = None
        if all(n["TRAIN"]) and all(n["TEST"]):
            model = ml.fit_family_model(rows, target, ctx.cfg)
            scored = model.score(rows.where(F.col("split") == "TEST"), keep=["target"]).withColumn("g", F.lit(1))
            auc = metrics.grouped_auc(scored, ["g"], "target", "score").first()["auc"]
        return cutoff, target, sum(n["TRAIN"]), sum(n["TEST"]), n["TEST"][1], auc

    for t in ctx.cfg.targets:
        ctx.training_set(t)
    found = side_by_side(test_model, [(c, t) for c in cutoffs for t in ctx.cfg.targets])
    return spark.createDataFrame(
        found, "cutoff date, target string, n_train bigint, n_test bigint, churned_test bigint, test_auc double"
    )


def run_tables(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    training_month: dt.date = TRAINING_RUN_MONTH,
    scoring_month: dt.date = SCORING_RUN_MONTH,
    run_time: dt.datetime = SCORING_RUN_TIME,
) -> DataFrame:
    """Store the tables of a training and a scoring run and return where each lies.

    Locations depend on ``base`` (by default a folder of its own for each ``root``), the run
    month and the table only, so a later run for the same months replaces the tables.
    """
    base = base or lasting_folder(spark, root, "runs")
    ctx = Training(spark, root, run_month=training_month)
    cohort = ctx.store.stored_cohort(scoring_month, run_time)
    targets = ctx.cfg.targets
    tables = [
        ("labels", None, training_month, ctx.labelled.select(*LABEL_KEYS, *targets)),
        ("labelled_features", None, training_month, feat.to_maps(ctx.labelled, [*LABEL_KEYS, *targets])),
        ("cohort", None, scoring_month, cohort.select(*COHORT_KEYS, *targets)),
        ("scoring_features", None, scoring_month, feat.to_maps(cohort, [*COHORT_KEYS, *targets])),
        *[("training_set", t, training_month, exported_set(ctx, t)) for t in targets],
    ]
    found = []
    for artifact, target, month, rows in tables:
        location = os.path.join(base, f"{month:%Y-%m}", artifact, *([target] if target else []))
        found.append((artifact, target, month, location, write_table(rows, location).count()))
    return spark.createDataFrame(found, "artifact string, target string, run_month date, location string, rows bigint")
