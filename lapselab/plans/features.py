"""Feature jobs: resolved views, point-in-time enrichment and feature-feed reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, SCORING_RUN_MONTH, SCORING_RUN_TIME, TRAINING_RUN_MONTH, ChurnConfig
from lapselab.functions import cleaning
from lapselab.functions.dates import months_crossed
from lapselab.functions.scores import is_missing
from lapselab.functions.text import clean_text
from lapselab.operators import features as feat
from lapselab.operators.asof import asof_join
from lapselab.plans.panel import Panel
from lapselab.session import new_workspace
from lapselab.sinks.tables import write_table
from lapselab.sources.schemas import (
    ALL_FEATURES,
    NUMERIC_FEATURES,
    PERSON_FEATURES,
    POLICY_FEATURES,
)

LABEL_KEYS = ["event_date", "customer_id", "policy_id", "family"]
COHORT_KEYS = ["event_date", "scored_at", "customer_id", "policy_id", "family"]


class FeatureStore:
    """The panel of one data folder plus its resolved feature views."""

    def __init__(self, spark: SparkSession, root: str, cfg: ChurnConfig = DEFAULT, store_histories: bool = False):
        self.panel = Panel(spark, root, cfg, store_histories=store_histories)
        self.cfg = cfg

    @cached_property
    def policy_view(self) -> DataFrame:
        return feat.policy_view(self.panel.tables.policy_features)

    @cached_property
    def person_view(self) -> DataFrame:
        return feat.person_view(self.panel.tables.person_features)

    def enrich(
        self, rows: DataFrame, time_col: str | None = "event_date", features: Sequence[str] = ALL_FEATURES
    ) -> DataFrame:
        """Rows with the chosen feature columns and the dates of their views, as of ``time_col``."""
        return feat.flatten(self.match(rows, time_col, features))

    def match(self, rows: DataFrame, time_col: str | None, features: Sequence[str] = ALL_FEATURES) -> DataFrame:
        """Rows with their matches in both views as structs ``pol`` and ``per``.

        The rows are stored first, as the lookup reads them several times.
        """
        tables = self.panel.tables
        stored = write_table(rows, new_workspace(self.panel.spark, "lookup-rows"))
        return feat.enrich(stored, tables.policy_features, tables.person_features, time_col, features)

    def labelled(self, run_month: dt.date = TRAINING_RUN_MONTH, features: Sequence[str] = ALL_FEATURES) -> DataFrame:
        """Label table with the chosen features as of each renewal date (wide form)."""
        return self.enrich(self.panel.labels(run_month), features=features)

    def cohort(self, run_month: dt.date = SCORING_RUN_MONTH, run_time: dt.datetime = SCORING_RUN_TIME,
               latest: bool = False) -> DataFrame:
        """Scoring cohort with features as of the run month, or the latest rows."""
        return self.enrich(self.panel.cohort(run_month, run_time), None if latest else "event_date")

    def stored_cohort(self, run_month: dt.date = SCORING_RUN_MONTH, run_time: dt.datetime = SCORING_RUN_TIME) -> DataFrame:
        """The cohort with features, stored for jobs that read it more than once."""
        return write_table(self.cohort(run_month, run_time), new_workspace(self.panel.spark, "cohort-features"))


def feature_version_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Person feature history resolved to one version per customer and date."""
    return FeatureStore(spark, root).person_view


def point_in_time_policy_features(spark: SparkSession, root: str) -> DataFrame:
    """Each label row with its policy's claim features as they stood on the renewal date."""
    store = FeatureStore(spark, root)
    rows = store.panel.labels(TRAINING_RUN_MONTH).select(*LABEL_KEYS)
    joined = feat.attach_as_of(rows, store.policy_view, feat.POLICY_VIEW_KEYS, "event_date", list(POLICY_FEATURES), "pol")
    return joined.select(
        *LABEL_KEYS,
        F.col("pol.feature_date").alias("policy_feature_date"),
        feat.named_map(POLICY_FEATURES, lambda n: F.col(f"pol.{n}")).alias("policy_values"),
    )


def point_in_time_person_features(spark: SparkSession, root: str) -> DataFrame:
    """Each label row with the holder's profile and credit features as of the renewal date."""
    store = FeatureStore(spark, root)
    rows = store.panel.labels(TRAINING_RUN_MONTH).select(*LABEL_KEYS)
    joined = feat.attach_as_of(rows, store.person_view, feat.PERSON_VIEW_KEYS, "event_date", list(PERSON_FEATURES), "per")
    return joined.select(
        *LABEL_KEYS,
        F.col("per.feature_date").alias("person_feature_date"),
        *[F.col(f"per.{n}").alias(n) for n in PERSON_FEATURES],
    )


def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """The enriched label table shared by all targets, stored once and returned as stored."""
    store = FeatureStore(spark, root)
    wide = store.labelled()
    out = feat.to_maps(wide, [*LABEL_KEYS, *DEFAULT.targets])
    return write_table(out, new_workspace(spark, "labelled-features"))


def expiring_features(
    spark: SparkSession, root: str, policy_months: int | None = 12, person_months: int | None = 24
) -> DataFrame:
    """Labels with the features that were at most so many months old at the renewal.

    Claims and incomes from years ago do not pass for current ones: all features of an
    expired match are NULL.
    """
    store = FeatureStore(spark, root)
    rows = store.match(store.panel.labels(TRAINING_RUN_MONTH).select(*LABEL_KEYS), "event_date")
    rows = feat.keep_fresh(rows, "pol", "event_date", policy_months, "policy_match")
    rows = feat.keep_fresh(rows, "per", "event_date", person_months, "person_match")
    return feat.to_maps(feat.flatten(rows), [*LABEL_KEYS, "policy_match", "person_match"])


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """The scoring cohort of 2021-06 with both views as of the run month."""
    wide = FeatureStore(spark, root).cohort()
    return feat.to_maps(wide, [*COHORT_KEYS, *DEFAULT.targets])


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """The scoring cohort with each entity's newest feature rows, as an online lookup would."""
    wide = FeatureStore(spark, root).cohort(latest=True)
    return feat.to_maps(wide, [*COHORT_KEYS, *DEFAULT.targets])


def _matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per label row and view: family, event_date and the matched feature date."""
    store = FeatureStore(spark, root)
    rows = store.panel.labels(TRAINING_RUN_MONTH).select(*LABEL_KEYS)
    pol = feat.attach_as_of(rows, store.policy_view, feat.POLICY_VIEW_KEYS, "event_date", [], "pol")
    per = feat.attach_as_of(rows, store.person_view, feat.PERSON_VIEW_KEYS, "event_date", [], "per")
    return pol.select(F.lit("policy").alias("view"), "family", "event_date", F.col("pol.feature_date").alias("fd")).unionByName(
        per.select(F.lit("person").alias("view"), "family", "event_date", F.col("per.feature_date").alias("fd"))
    )


def feature_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age in days of the matched feature rows at each renewal, per view and family."""
    m = _matches(spark, root)
    age = F.datediff("event_date", "fd")
    return m.groupBy("view", "family").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("fd").alias("matched"),
        F.avg(age).alias("mean_age_days"),
        F.max(age).alias("max_age_days"),
    )


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Label rows that found any feature row, per view and renewal month."""
    m = _matches(spark, root)
    return (
        m.groupBy("view", F.trunc("event_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("fd").alias("matched"))
        .withColumn("coverage", F.col("matched") / F.col("rows"))
    )


def missing_rates_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of label rows missing each feature, per renewal month.

    One aggregation computes all 77 missing counts per month; the small result is
    then unpivoted, so the wide rows are never exploded.
    """
    wide = FeatureStore(spark, root).labelled()
    counts = wide.groupBy(F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(F.col(n), n in NUMERIC_FEATURES)).alias(n) for n in ALL_FEATURES],
    )
    long = counts.unpivot(["month", "rows"], list(ALL_FEATURES), "feature", "missing")
    return long.select("month", "feature", "rows", "missing", (F.col("missing") / F.col("rows")).alias("missing_share"))


def _long_labels(wide: DataFrame) -> DataFrame:
    churned = F.coalesce(*[F.col(t) for t in DEFAULT.targets])
    return wide.withColumn("churned", churned)


def churn_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate by socioeconomic level and zone of the holder, per family."""
    wide = _long_labels(FeatureStore(spark, root).labelled(features=["socioeconomic_level", "zone_group"]))
    return (
        wide.groupBy("family", "socioeconomic_level", "zone_group")
        .agg(F.count(F.lit(1)).alias("renewals"), F.sum("churned").cast("long").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("renewals"))
    )


def claim_band(c):
    """Band of a billed amount: none, zero_or_less, under_100, under_1000, over_1000."""
    return (
        F.when(c.isNull() | F.isnan(c), "none")
        .when(c <= 0, "zero_or_less")
        .when(c < 100, "under_100")
        .when(c < 1000, "under_1000")
        .otherwise("over_1000")
    )


def churn_by_claim_band(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per family by band of billed claims as of the renewal date."""
    wide = _long_labels(FeatureStore(spark, root).labelled(features=["amount_usd_billed"]))
    return (
        wide.groupBy("family", claim_band(F.col("amount_usd_billed")).alias("band"))
        .agg(F.count(F.lit(1)).alias("renewals"), F.sum("churned").cast("long").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("renewals"))
    )


def clean_district(spark: SparkSession, root: str) -> DataFrame:
    """Each district spelling with its cleaned form and row count."""
    people = FeatureStore(spark, root).panel.tables.person_features
    return people.groupBy("district").agg(F.count(F.lit(1)).alias("rows")).select(
        "district", clean_text(F.col("district")).alias("cleaned"), "rows"
    )


def clean_features(spark: SparkSession, root: str) -> DataFrame:
    """Enriched label rows after the cleaning rules (district default and text, zero-filled totals)."""
    wide = FeatureStore(spark, root).labelled()
    cleaned = cleaning.clean_wide(wide.select(*LABEL_KEYS, *DEFAULT.targets, *ALL_FEATURES))
    return feat.to_maps(cleaned, [*LABEL_KEYS, *DEFAULT.targets])


SCORE_PROFILE = (
    "policy_features:amount_usd_billed", "policy_features:claims_month_0",
    "person_features:socioeconomic_level", "person_features:avg_income",
)


def enrich_stored_scores(spark: SparkSession, root: str, features: Sequence[str] = SCORE_PROFILE) -> DataFrame:
    """Every stored score with the listed ``view:feature`` values as they stood in its run month."""
    chosen = feat.chosen_features(features)
    store = FeatureStore(spark, root)
    scores = store.panel.tables.prior_scores
    return store.enrich(scores, features=chosen).select(*scores.columns, *chosen)


def feature_staleness_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Months since each customer's newest profile at each of their renewals."""
    store = FeatureStore(spark, root)
    renewals = store.panel.calendar.where(F.col("customer_id").isNotNull()).select("customer_id", "event_date").distinct()
    profiles = store.panel.tables.person_features.select("customer_id", "feature_date").distinct()
    matched = feat.attach_as_of(renewals, profiles, feat.PERSON_VIEW_KEYS, "event_date", [], "per")
    return matched.select("customer_id", "event_date", F.col("per.feature_date").alias("profile_date")).withColumn(
        "months_old", months_crossed(F.col("profile_date"), F.col("event_date")).cast("int")
    )


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, how often a label row's value differs from what was loaded before its renewal."""
    store = FeatureStore(spark, root)
    tables = store.panel.tables
    labels = write_table(store.panel.labels(TRAINING_RUN_MONTH).select(*LABEL_KEYS), new_workspace(spark, "skew-labels"))
    rows = feat.enrich(labels, tables.policy_features, tables.person_features, "event_date")
    for raw, keys, loaded, cols, alias in (
        (tables.policy_features, feat.POLICY_VIEW_KEYS, "computed_at", POLICY_FEATURES, "known_pol"),
        (tables.person_features, feat.PERSON_VIEW_KEYS, "ingested_at", PERSON_FEATURES, "known_per"),
    ):
        known = feat.known_versions(raw, keys, loaded, cols)
        rows = asof_join(rows, known, keys, "event_date", "known_from", list(cols), match_alias=alias)

    def differences(name: str) -> F.Column:
        view = "pol" if name in POLICY_FEATURES else "per"
        used, known = F.col(f"{view}.{name}"), F.col(f"known_{view}.{name}")
        no_use, unknown = (is_missing(c, name in NUMERIC_FEATURES) for c in (used, known))
        return F.struct(
            F.count_if(~no_use & ~unknown & (used != known)).alias("changed"),
            F.count_if(unknown & ~no_use).alias("appeared"),
            F.count_if(no_use & ~unknown).alias("vanished"),
        ).alias(name)

    counts = rows.agg(F.count(F.lit(1)).alias("rows"), *[differences(n) for n in ALL_FEATURES])
    long = counts.unpivot(["rows"], list(ALL_FEATURES), "feature", "n").select("feature", "rows", "n.*")
    return long.withColumn("skew", F.try_divide(F.col("changed") + F.col("appeared") + F.col("vanished"), F.col("rows")))
