"""Groups of keys that are linked through shared values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselab.session import new_workspace
from lapselab.sinks.tables import write_table


def linked_groups(rows: DataFrame, key: str, shared: str) -> DataFrame:
    """The smallest ``key`` that each ``key`` reaches over rows with equal ``shared`` values, as ``group_id``.

    Each pass offers every key the smallest group around it, hands that offer on to the
    head of the key's own group, so that whole groups merge at once, and then follows the
    heads one step further.  Long chains thus take few passes.  A NULL in ``shared`` links nothing.
    """
    work = new_workspace(rows.sparkSession, "groups")
    links = write_table(rows.where(F.col(shared).isNotNull()).select(key, shared).distinct(), f"{work}/links")
    groups = write_table(rows.select(key, F.col(key).alias("group_id")).distinct(), f"{work}/start")
    passes = 0
    while True:
        passes += 1
        least = links.join(groups, key).groupBy(shared).agg(F.min("group_id").alias("least"))
        near = links.join(least, shared).groupBy(key).agg(F.min("least").alias("least"))
        heads = groups.join(near, key).select(F.col("group_id").alias(key), "least")
        offers = near.unionByName(heads).groupBy(key).agg(F.min("least").alias("least"))
        joined = groups.join(offers, key, "left").select(
            key, F.col("group_id").alias("before"), F.least("group_id", "least").alias("head")
        )
        merged = write_table(joined, f"{work}/merged-{passes}")
        heads = merged.select(F.col(key).alias("head"), F.col("head").alias("group_id"))
        after = write_table(merged.join(heads, "head").select(key, "group_id", "before"), f"{work}/groups-{passes}")
        groups = after.drop("before")
        if after.where("group_id <> before").isEmpty():
            return groups
