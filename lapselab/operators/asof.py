"""As-of join: attach the newest (or next) right-side row by key and time.

Spark has no as-of join, and a range join fans out to every older feature row.
Instead the distinct (key, time) probes of the left side are unioned with the
right-side rows, ordered by time within each key, and the nearest right row is
carried over with ``last``/``first(..., ignorenulls=True)`` as a struct, so a
NULL inside the matched row is never filled from another row.  Each window
partition holds one row per distinct probe time and one per right-side time of a
single key, which the calendar bounds.  The matches are joined back to the left
side on (key, time); adaptive execution splits a skewed key on that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselab.operators.clustering import clustered

MATCH = "__asof_match"
WIDE_ROWS_PER_PART = 200_000


def asof_matches(
    probes: DataFrame,
    right: DataFrame,
    keys: list[str],
    probe_time: str,
    right_time: str,
    right_cols: list[str],
    direction: str = "backward",
    match_alias: str = "match",
) -> DataFrame:
    """Each distinct (keys, probe_time) of ``probes`` with a struct of its matched right row.

    backward: the right row with the greatest ``right_time <= probe_time``.
    forward: the right row with the smallest ``right_time >= probe_time``.
    Right rows with a NULL key are dropped, so a probe with a NULL key gets a NULL
    struct, as does a probe with no match.  ``right`` must be unique on
    (keys, right_time).  The struct holds ``right_time`` and ``right_cols``.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(direction)
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    distinct_probes = probes.select(*keys, F.col(probe_time).alias("__t")).distinct()
    payload = F.struct(*[F.col(c) for c in [right_time, *right_cols]])
    facts = right.where(key_ok).select(
        *keys, F.col(right_time).alias("__t"), payload.alias(MATCH),
        F.lit(0 if direction == "backward" else 1).alias("__order"),
    )
    probe_rows = distinct_probes.select(
        *keys, "__t", F.lit(None).cast(facts.schema[MATCH].dataType).alias(MATCH),
        F.lit(1 if direction == "backward" else 0).alias("__order"),
    )
    # Facts sort before probes on equal times when looking back, after them when looking forward,
    # so a fact at exactly the probe time is matched in both directions.
    w = Window.partitionBy(*keys).orderBy("__t", "__order")
    if direction == "backward":
        nearest = F.last(MATCH, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        is_probe = F.col("__order") == 1
    else:
        nearest = F.first(MATCH, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
        is_probe = F.col("__order") == 0
    return (
        facts.unionByName(probe_rows)
        .select(*keys, "__t", "__order", nearest.alias(match_alias))
        .where(is_probe)
        .select(*keys, F.col("__t").alias(probe_time), match_alias)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    right_cols: list[str],
    direction: str = "backward",
    match_alias: str = "match",
) -> DataFrame:
    """Left rows, each once, with a struct column ``match_alias`` of the matched right row.

    The matching is ``asof_matches`` on the left side's distinct (keys, time);
    a NULL key never matches and unmatched rows get a NULL struct.
    """
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    matched = asof_matches(left.where(key_ok), right, keys, left_time, right_time, right_cols, direction, match_alias)
    renamed = matched.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col(left_time).alias("__k_t"), match_alias)
    cond = [F.col(k) == F.col(f"__k_{k}") for k in keys] + [F.col(left_time) == F.col("__k_t")]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"__k_{k}" for k in keys], "__k_t")


def latest_versions(
    left: DataFrame, left_time: str, cluster: str, views: dict[str, tuple[DataFrame, list[str], str, str, list[str]]]
) -> DataFrame:
    """Left rows, each once, with a struct per view of its newest row at ``left_time``.

    ``views`` maps the struct's name to (rows, keys, time, version, columns); of several versions
    for one time the greatest counts.  ``cluster`` is a key of every view: all rows meet once by
    it, and each view then carries its values forward within its own keys.  So no value is
    shuffled twice, and a key's rows should be few enough for one task.  A NULL key matches nothing.
    The rows carry all columns through a sort for each view, so parts have a bounded number of
    rows that sort in memory.  ``left`` and the views are counted first and should be stored.
    """
    row = F.struct(*left.columns).alias("__row")
    rows = left.where(F.col(cluster).isNotNull())
    all_keys = list(dict.fromkeys(k for _, keys, *_ in views.values() for k in keys))
    rows = rows.select(*all_keys, F.col(left_time).alias("__t"), row)
    for name, (facts, keys, time, version, cols) in views.items():
        match = F.struct(time, *cols).alias(name)
        facts = facts.dropna(subset=keys).select(*keys, F.col(time).alias("__t"), F.col(version).alias(f"__v_{name}"), match)
        rows = rows.unionByName(facts, allowMissingColumns=True)
    rows = clustered(rows, cluster, rows_per_part=WIDE_ROWS_PER_PART)
    is_left, waiting = F.col("__row").isNotNull(), list(views)
    for name, (_, keys, *_) in views.items():
        so_far = Window.partitionBy(*keys).orderBy("__t", is_left, f"__v_{name}").rowsBetween(Window.unboundedPreceding, 0)
        waiting.remove(name)
        needed = is_left
        for later in waiting:
            needed |= F.col(f"__v_{later}").isNotNull() | F.col(later).isNotNull()
        rows = rows.withColumn(name, F.last(name, ignorenulls=True).over(so_far)).where(needed)
    matched = rows.select("__row.*", *views)
    return matched.unionByName(left.where(F.col(cluster).isNull()), allowMissingColumns=True)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, cols: list[str], alias: str = "match") -> DataFrame:
    """One row per key: a struct of ``cols`` from the row with the greatest ``order_col``."""
    return df.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias(alias)
    )
