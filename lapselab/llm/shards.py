"""Cut a corpus into shards that each hold every source in its overall proportion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.tables import SLICES, numbered, read, slice_of


def interleave(rows: DataFrame, key: str, stratum: str, shards: int, seed: int = 0) -> DataFrame:
    """Deal ``rows`` into ``shards`` numbered from 0, with columns ``shard`` and ``slot`` added.

    Each stratum is shuffled by a seeded hash of ``key`` and its rows get the fractional
    ranks (rank + 1/2) / size.  All rows are then lined up by fractional rank and cut into
    equal stretches, so every shard matches the mixture and shard sizes differ by one row
    at most.  ``slot`` counts a shard's rows from 0.

    Rows without a stratum form one of their own.  Rows with equal keys keep no defined
    order among themselves.  No rows give no shards.  Existing columns named ``shard`` or
    ``slot`` are replaced.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row")).select(
        "_row",
        F.coalesce(F.concat(F.lit("="), F.col(f"_row.`{stratum}`").cast("string")), F.lit("")).alias("_stratum"),
        F.xxhash64(F.lit(seed), F.col(f"_row.`{key}`")).alias("_shuffle"),
    )
    rows = rows.withColumn("_slice", slice_of("_shuffle"))
    ranked = numbered(rows, ["_stratum"], "_slice", ["_shuffle"], "_rank")
    sizes = rows.groupBy("_stratum").agg(F.count("*").alias("_size"))
    lined_up = ranked.join(sizes, "_stratum").select(
        "_row",
        "_stratum",
        "_shuffle",
        F.lit(0).alias("_all"),
        ((2 * F.col("_rank") + 1) / (2 * F.col("_size"))).alias("_fraction"),
    )
    lined_up = lined_up.withColumn("_part", F.floor(F.col("_fraction") * SLICES).cast("int"))
    lined_up = numbered(lined_up, ["_all"], "_part", ["_fraction", "_stratum", "_shuffle"], "_place")
    total = max(rows.count(), 1)
    dealt = lined_up.withColumn("shard", F.expr(f"int(_place * {shards} div {total})"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return dealt.select("_row.*", "shard", (F.col("_place") - first).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards of the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleave(documents, "doc_id", "source", 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
