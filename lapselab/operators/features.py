"""Feature views: version resolution, point-in-time and latest lookups, feature maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselab.operators.asof import asof_join, latest_per_key, latest_versions
from lapselab.sources.schemas import (
    ALL_FEATURES,
    NUMERIC_FEATURES,
    PERSON_FEATURES,
    POLICY_FEATURES,
    STRING_FEATURES,
)

POLICY_VIEW_KEYS = ["customer_id", "policy_id"]
PERSON_VIEW_KEYS = ["customer_id"]
PROFILE_MONTHS = 12


VIEWS = {"policy_features": POLICY_FEATURES, "person_features": PERSON_FEATURES}


def chosen_features(names: Sequence[str]) -> list[str]:
    """The feature columns behind ``view:feature`` names; an unknown one is an error."""
    for name in names:
        view, _, feature = name.partition(":")
        if view not in VIEWS:
            raise ValueError(f"unknown view {view!r} in {name!r}")
        if feature not in VIEWS[view]:
            raise ValueError(f"unknown feature {feature!r} of view {view!r}")
    return [name.partition(":")[2] for name in names]


def resolve_versions(df: DataFrame, keys: list[str], version_col: str, value_cols: list[str]) -> DataFrame:
    """One row per (keys): the latest ``version_col`` wins, with the number of versions loaded.

    The reduction is a partial aggregation, so restated and repeated versions are
    merged before the shuffle.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in [version_col, *value_cols]]), F.col(version_col))
    return df.groupBy(*keys).agg(latest.alias("v"), F.count(F.lit(1)).alias("versions")).select(
        *keys, F.col(f"v.{version_col}").alias(version_col), "versions", *[F.col(f"v.{c}").alias(c) for c in value_cols]
    )


def policy_view(policy_features: DataFrame, cols: Sequence[str] = POLICY_FEATURES) -> DataFrame:
    """Resolved policy view: non-NULL keys, one row per (policy, customer, feature_date)."""
    keyed = policy_features.where(F.col("policy_id").isNotNull() & F.col("customer_id").isNotNull())
    return resolve_versions(keyed, ["policy_id", "customer_id", "feature_date"], "computed_at", list(cols))


def person_view(person_features: DataFrame, cols: Sequence[str] = PERSON_FEATURES) -> DataFrame:
    """Resolved person view: one row per (customer, feature_date), latest ingestion."""
    return resolve_versions(
        person_features.where(F.col("customer_id").isNotNull()),
        ["customer_id", "feature_date"],
        "ingested_at",
        list(cols),
    )


def profiles_as_known(person_features: DataFrame) -> DataFrame:
    """The newest profile of each customer as it was known from each ``ingested_at`` on.

    Columns ``customer_id``, ``ingested_at``, ``feature_date`` and the person features.  The
    newest profile has the greatest feature date, and of equal ones the latest load.
    """
    profile = F.struct("feature_date", F.col("ingested_at").alias("loaded"), *PERSON_FEATURES)
    loads = person_features.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "ingested_at").agg(F.max(profile).alias("v"))
    so_far = F.max("v").over(Window.partitionBy("customer_id").orderBy("ingested_at"))
    return loads.withColumn("v", so_far).select("customer_id", "ingested_at", "v.feature_date", *[f"v.{c}" for c in PERSON_FEATURES])


def known_versions(df: DataFrame, keys: list[str], loaded: str, cols: Sequence[str]) -> DataFrame:
    """What was known of each key from each day on: columns ``known_from`` and ``cols``.

    A row counts from its feature date on, but not before the day after it was loaded.
    Of the rows that count, the one of the newest date holds, in its latest version.
    A key's history is bounded by the calendar and its restatements.
    """
    known_from = F.greatest("feature_date", F.date_add(F.to_date(loaded), 1))
    rows = df.dropna(subset=keys).select(*keys, known_from.alias("known_from"), F.struct("feature_date", loaded, *cols).alias("v"))
    newest = rows.groupBy(*keys, "known_from").agg(F.max("v").alias("v"))
    so_far = F.max("v").over(Window.partitionBy(*keys).orderBy("known_from"))
    return newest.select(*keys, "known_from", so_far.alias("v")).select(*keys, "known_from", *[f"v.{c}" for c in cols])


def attach_as_of(left: DataFrame, view: DataFrame, keys: list[str], time_col: str, cols: list[str], alias: str) -> DataFrame:
    """Left rows, each once, with struct ``alias`` of the view row newest at ``time_col``."""
    return asof_join(left, view, keys, time_col, "feature_date", cols, "backward", alias)


def keep_fresh(rows: DataFrame, match: str, time_col: str, months: int | None, to: str) -> DataFrame:
    """Clear the struct ``match`` where its feature date is over ``months`` months before ``time_col``.

    Column ``to`` tells 'fresh', 'expired' or 'none' (nothing matched).  An older row never
    steps in for an expired one.  Without ``months`` every match is fresh.
    """
    expired = F.lit(False) if months is None else F.col(f"{match}.feature_date") < F.add_months(time_col, -months)
    state = F.when(F.col(match).isNull(), "none").when(expired, "expired").otherwise("fresh")
    return rows.withColumn(to, state).withColumn(match, F.when(F.col(to) == "fresh", F.col(match)))


def fill_from_profiles(records: DataFrame, person_features: DataFrame, months: int | None = PROFILE_MONTHS) -> DataFrame:
    """Records whose missing person features come from the profile known when they arrived.

    ``records`` has ``customer_id``, ``received_at`` and the feature columns.  A profile that was
    older than ``months`` months on arrival counts as none.  Values that were sent always win.
    Adds ``profile_date``.
    """
    asked = records.select("customer_id").distinct()
    known = profiles_as_known(person_features.join(asked, "customer_id", "left_semi"))
    found = asof_join(
        records, known, PERSON_VIEW_KEYS, "received_at", "ingested_at", ["feature_date", *PERSON_FEATURES], match_alias="profile"
    )
    found = keep_fresh(found, "profile", "received_at", months, "profile_state")
    return found.select(
        *[F.coalesce(c, f"profile.{c}").alias(c) if c in PERSON_FEATURES else c for c in records.columns],
        F.col("profile.feature_date").alias("profile_date"),
    )


def attach_latest(left: DataFrame, view: DataFrame, keys: list[str], cols: list[str], alias: str) -> DataFrame:
    """Left rows, each once, with struct ``alias`` of the view row with the greatest date."""
    newest = latest_per_key(view, keys, "feature_date", ["feature_date", *cols], alias)
    renamed = newest.select(*[F.col(k).alias(f"__v_{k}") for k in keys], alias)
    cond = [F.col(k) == F.col(f"__v_{k}") for k in keys]
    return left.join(renamed, cond, "left").drop(*[f"__v_{k}" for k in keys])


def named_map(names: tuple[str, ...] | list[str], value: callable) -> Column:
    """map(name -> value(name)) with every name once, in the given order."""
    pairs: list[Column] = []
    for n in names:
        pairs += [F.lit(n), value(n)]
    return F.create_map(*pairs)


def flatten(df: DataFrame) -> DataFrame:
    """Expands the ``pol`` and ``per`` structs, where present, into feature dates and feature columns."""
    base = [c for c in df.columns if c not in ("pol", "per")]
    views = {alias: name for alias, name in (("pol", "policy"), ("per", "person")) if alias in df.columns}
    return df.select(
        *base,
        *[F.col(f"{alias}.feature_date").alias(f"{name}_feature_date") for alias, name in views.items()],
        *[F.col(f"{alias}.{n}").alias(n) for alias in views for n in df.schema[alias].dataType.names if n != "feature_date"],
    )


def policy_values() -> Column:
    """map of the 62 policy view columns, from wide columns."""
    return named_map(POLICY_FEATURES, lambda n: F.col(n).cast("double"))


def num_features() -> Column:
    """map of the 70 numeric features (policy view, then person view), from wide columns."""
    return named_map(NUMERIC_FEATURES, lambda n: F.col(n).cast("double"))


def str_features() -> Column:
    """map of the 7 string features of the person view, from wide columns."""
    return named_map(STRING_FEATURES, lambda n: F.col(n))


def to_maps(df: DataFrame, keep: list[str], num_name: str = "num_features", str_name: str = "str_features") -> DataFrame:
    return df.select(*keep, num_features().alias(num_name), str_features().alias(str_name))


def enrich(
    left: DataFrame,
    policy_features: DataFrame,
    person_features: DataFrame,
    time_col: str | None,
    features: Sequence[str] = ALL_FEATURES,
) -> DataFrame:
    """Adds ``pol`` and ``per`` structs: as of ``time_col``, or the latest rows when None.

    Only the columns of ``features`` are read, and a view without any of them is left out.
    An unknown name is an error.

    As of a date, the left rows and both views meet once by customer; a NULL customer
    matches neither view.
    """
    if unknown := sorted(set(features).difference(ALL_FEATURES)):
        raise ValueError(f"unknown features: {', '.join(unknown)}")
    policy_cols = [n for n in POLICY_FEATURES if n in features]
    person_cols = [n for n in PERSON_FEATURES if n in features]
    policy, person = policy_view(policy_features, policy_cols), person_view(person_features, person_cols)
    if time_col is None or not (policy_cols and person_cols):
        for view, keys, cols, alias in (
            (policy, POLICY_VIEW_KEYS, policy_cols, "pol"),
            (person, PERSON_VIEW_KEYS, person_cols, "per"),
        ):
            if cols and time_col is None:
                left = attach_latest(left, view, keys, cols, alias)
            elif cols:
                left = attach_as_of(left, view, keys, time_col, cols, alias)
        return left
    views = {
        "pol": (policy_features, POLICY_VIEW_KEYS, "feature_date", "computed_at", policy_cols),
        "per": (person_features, PERSON_VIEW_KEYS, "feature_date", "ingested_at", person_cols),
    }
    return latest_versions(left, time_col, "customer_id", views)
