"""Choosing between the model in use and a newer one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.config import ChurnConfig
from lapselab.functions.dates import check_date
from lapselab.ml import training as ml
from lapselab.operators import metrics
from lapselab.plans.modeling import Training, side_by_side, training_context
from lapselab.session import lasting_folder
from lapselab.sinks.models import ModelRegistry


def auc_of(model: ml.FamilyModel | None, rows: DataFrame) -> float | None:
    """Area under the ROC curve over ``rows``; None without a model or if a class is absent."""
    if model is None:
        return None
    scored = model.score(rows, keep=["target"]).withColumn("all", F.lit(1))
    found = metrics.grouped_auc(scored, ["all"], "target", "score").first()
    return found and found["auc"]


def trained(rows: DataFrame, target: str, cfg: ChurnConfig) -> ml.FamilyModel | None:
    """A model of the TRAIN rows; None if these lack a class."""
    classes = rows.where(F.col("split") == "TRAIN").agg(F.count_distinct("target")).first()[0]
    return ml.fit_family_model(rows, target, cfg) if classes == 2 else None


IN_USE = ("0.1.0", dt.date(2020, 5, 1))
NEWER = ("0.2.0", dt.date(2021, 1, 1))
JUDGED = (dt.date(2021, 1, 1), dt.date(2021, 5, 1))


def model_promotion(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    in_use: tuple[str, dt.date] = IN_USE,
    newer: tuple[str, dt.date] = NEWER,
    judged: tuple[dt.date, dt.date] = JUDGED,
    ctx: Training | None = None,
) -> DataFrame:
    """Publishes each target's newer model where it ranks the latest renewals better than the one in use.

    ``in_use`` and ``newer`` are a version and the date before which its training renewals were
    checked.  Both models are stored in the registry under ``base``, by default a lasting folder
    for ``root``; ``ModelRegistry.load`` gives later jobs the published one.
    """
    ctx = ctx or training_context(spark, root)
    registry = ModelRegistry(spark, base or lasting_folder(spark, root, "promoted"))
    checked = check_date(F.col("event_date"), ctx.cfg.check_offset_months)
    for t in ctx.cfg.targets:
        ctx.training_set(t)

    def measured(case: tuple[str, tuple[str, dt.date]]) -> tuple:
        target, (version, before) = case
        known = ctx.training_set(target).where(checked < F.lit(before)).withColumn("split", F.lit("TRAIN"))
        latest = ctx.training_set(target).where((F.col("event_date") >= F.lit(judged[0])) & (F.col("event_date") < F.lit(judged[1])))
        model = trained(known, target, ctx.cfg)
        if model is not None:
            registry.save(model, version)
        return known.count(), latest.count(), auc_of(model, latest)

    cases = [(t, v) for t in ctx.cfg.targets for v in (in_use, newer)]
    found = dict(zip(cases, side_by_side(measured, cases)))
    rows = []
    for t in ctx.cfg.targets:
        (n_old, n_judged, old), (n_new, _, new) = found[t, in_use], found[t, newer]
        promoted = old is not None and new is not None and new > old
        rows.append((t, n_old, n_new, n_judged, old, new, promoted, newer[0] if promoted else in_use[0]))
    registry.publish({r[0]: r[-1] for r in rows})
    return spark.createDataFrame(
        rows,
        "target string, n_train_current bigint, n_train_new bigint, n_judged bigint, current_auc double, "
        "new_auc double, promoted boolean, published_version string",
    )
