"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselab.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` of one sortable type.  Each pass links every node
    to the smallest one around it, first for larger neighbours, then for smaller ones, until
    each component is a star around its smallest node.  Links to itself, repeated links and
    links with a null are dropped.
    """
    now = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        large = stored(large, "links")
        # Each b hands its least neighbour to the others.
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        small = (
            large.join(least, "b")
            .select(F.explode(F.array(F.struct("least", F.col("b").alias("x")), F.struct("least", F.col("a").alias("x")))).alias("l"))
            .select(F.col("l.least").alias("a"), F.col("l.x").alias("b"))
            .where("a <> b")
            .distinct()
        )
        now = stored(small, "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state
