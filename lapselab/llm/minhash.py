"""Near-duplicate documents by the word runs they share, found through MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.components import components
from lapselab.llm.overlaps import overlapping
from lapselab.llm.tables import read, stored

SHINGLE_WORDS, PERCENT = 5, 85
# Two sets that share 85 % agree in 27 of 32 coordinates on average, and in fewer than 16 once in two million pairs.
COORDINATES, MATCHES = 32, 16
SEEDS = np.random.default_rng(42).integers(0, 2**64, (2, COORDINATES), dtype=np.uint64)
REMEMBERED_WORDS = 1_000_000
# Shingles whose coordinates are computed at once.
BLOCK = 1 << 16
LAST_KEY = np.iinfo(np.int64).max  # stands for a missing key


class WordHashes(dict):
    """64-bit hashes of words; each word is hashed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole text if it has fewer."""
    found = (text or "").encode().lower().split()
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    n = min(words, len(found))
    out = np.full(max(len(h) - n + 1, 0) if n else 0, n, np.uint64)
    for k in range(n):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + h[k : k + len(out)]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> np.uint64(32)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signature of each filled set: one number per coordinate, which also tells the coordinate."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    every = np.concatenate(sets)
    out = np.empty((len(sets), COORDINATES), np.uint64)
    for k, (mask, factor) in enumerate(SEEDS.T):
        least = np.minimum.reduceat((every ^ mask) * (factor | np.uint64(1)), starts)
        out[:, k] = (least & ~np.uint64(COORDINATES - 1)) | np.uint64(k)
    return out.view(np.int64)


def signed(documents: DataFrame, words: int) -> DataFrame:
    """Size, digest and signature of each document's shingle set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(t, words, hashes) for t in batch["text"]]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            tokens: list[np.ndarray | None] = [None] * len(sets)
            filled = np.flatnonzero(sizes)
            for at in np.split(filled, np.flatnonzero(np.diff(np.cumsum(sizes[filled]) // BLOCK)) + 1) if len(filled) else []:
                for i, row in zip(at.tolist(), signatures([sets[i] for i in at.tolist()])):
                    tokens[i] = row
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pd.DataFrame({"key": batch["key"], "mark": batch["mark"], "n_shingles": sizes, "digest": digests, "tokens": tokens})

    return documents.mapInPandas(sign, "key long, mark long, n_shingles long, digest binary, tokens array<long>")


def candidates(sets: DataFrame) -> DataFrame:
    """Links that connect all sets whose signatures agree in MATCHES coordinates.

    Sets are posted under each coordinate and its value.  Values that a single set has are
    skipped, and so are sets with fewer than MATCHES others.  Of the rest, sets that agree in
    MATCHES coordinates share one of the first ones of both, wherever these are put in one
    order.  The rarest come first, so values from very common passages are seldom used.
    """
    posts = sets.select("id", F.explode("tokens").alias("token"))
    shared = posts.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    lists = posts.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("lists"))
    prefix = (
        lists.where(F.size("lists") >= MATCHES)
        .join(sets.select("id", F.col("tokens").alias("items")), "id")
        .select("id", "items", F.explode(F.slice("lists", F.lit(1), F.size("lists") - MATCHES + 1)).alias("post"))
        .select(F.col("post.token").alias("group"), "id", "items")
    )
    return overlapping(stored(prefix, "posted-signatures"), lambda shared, size, sizes: shared >= MATCHES)


def near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``words``-word runs share ``percent`` % or more of their union.

    Returns ``key``, ``n_shingles`` (the size of the set), ``component_id`` (the smallest key
    that links lead to) and ``kept``, true for one document of each group.  Only A to Z count as
    lower case.  A text with fewer words is one run; one without words, or a null one, has an
    empty set and is linked with nothing.  ``key`` is an integer; rows without one come last
    in their group, so ``component_id`` is null only where no row of the group has a key, and
    such rows are kept.  Rows with equal keys are documents of their own.

    1. Equal sets are folded, so copies are never paired.
    2. Signatures bring together sets that may share enough (see ``candidates``).  MATCHES suits
       a ``percent`` of 80 or more.
    3. The full sets of each such cluster are compared.
    """
    source = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(int(LAST_KEY))).alias("key"),
        F.xxhash64(text).alias("mark"),
        F.col(text).alias("text"),
    )
    marked = stored(signed(source, words), "signatures")
    sets = stored(
        marked.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.min_by("mark", "key").alias("mark"), F.first("tokens").alias("tokens"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    clusters = stored(components(candidates(sets)), "clusters")
    clusters = clusters.unionAll(clusters.select(F.col("component").alias("node"), "component").distinct())
    members = sets.join(clusters, F.col("id") == F.col("node")).select("key", "mark", "id", F.col("component").alias("group"))

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            items = [shingles(t, words, hashes).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"group": batch["group"], "id": batch["id"], "items": items})

    texts = source.join(members, ["key", "mark"]).select("group", "id", "text")
    full = stored(texts.mapInPandas(full_sets, "group long, id long, items array<long>"), "full-sets")
    linked = components(overlapping(full, lambda shared, size, sizes: 100 * shared >= percent * (size + sizes - shared)))
    grouped = sets.join(linked, F.col("id") == F.col("node"), "left").select("digest", "key", F.coalesce("component", "id").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("key").alias("component_id"))
    of_set = stored(grouped.join(smallest, "group").select("digest", "component_id"), "set-groups")
    missing = F.lit(int(LAST_KEY))
    return (
        marked.join(of_set, "digest", "left")
        .withColumn("component_id", F.coalesce("component_id", "key"))
        .select(
            F.nullif("key", missing).alias(key),
            "n_shingles",
            F.nullif("component_id", missing).alias("component_id"),
            (F.col("key") == F.col("component_id")).alias("kept"),
        )
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates by shared five-word runs."""
    return near_duplicates(read(spark, sf_dir, "documents"))
