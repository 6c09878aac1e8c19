"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.components import components
from lapselab.llm.tables import read, stored

SHINGLE_WORDS, MAX_BITS = 3, 2
SEED = 42
# Reference fingerprints whose distances are compared before two fingerprints are.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
# Shingles whose bits are summed at once.
BLOCK = 1 << 17


def fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """SimHash of each text: a bit is set if it is in over half of its shingle hashes.

    Letters A to Z count as lower case, words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    out = np.zeros(len(texts), np.uint64)
    hashes: list[int] = []
    owners: list[int] = []
    sizes: list[int] = []

    def flush() -> None:
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            starts = np.cumsum([0, *sizes[:-1]])
            ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
            over = 2 * ones > np.array(sizes)[:, None]
            out[owners] = np.packbits(over, axis=1, bitorder="little").view("<u8")[:, 0]
            hashes.clear(), owners.clear(), sizes.clear()

    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        n = min(shingle_words, len(words))
        starts = [0, *(ends[: len(words) - n] + 1).tolist()]
        found = [digest(joined[s:e], SEED) for s, e in zip(starts, ends[n - 1 :].tolist())]
        hashes += found
        owners.append(i)
        sizes.append(len(found))
        if len(hashes) > BLOCK:
            flush()
    flush()
    return out


def near_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs with equal keys whose fingerprints differ in ``max_bits`` bits at most.

    Every fingerprint has a table row of distances to the pivots.  By the triangle
    inequality no coordinate of a near pair differs by more than ``max_bits``: rows are
    sorted by the first coordinate within their key, only neighbours up to that difference
    are paired, the other coordinates discard most pairs, and the rest is verified.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    left, right = [], []
    i, step = np.arange(len(keys)), 1
    while (i := i[i + step < len(keys)]).size:
        j = i + step
        i = i[(keys[i] == keys[j]) & (table[j, 0] - table[i, 0] <= max_bits)]
        a, b = i, i + step
        for p in range(1, len(PIVOTS)):
            near = np.abs(table[a, p] - table[b, p]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        left.append(order[a[near]])
        right.append(order[b[near]])
        step += 1
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that links ``a``–``b`` connect each of ``n`` positions with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_links(prints: DataFrame, max_bits: int, spare: int = 3) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` bits of each other.

    The 64 bits are cut into ``max_bits + spare`` bands.  Two near fingerprints agree in all
    but ``max_bits`` bands at least, so they meet under one of the keys made of ``spare``
    bands.  Each key's group is searched with pivot tables, and of its links only a tree per
    connected group is returned: never all pairs.
    """
    bands = max_bits + spare
    edges = [64 * k // bands for k in range(bands + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(bands), spare)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    spread = prints.select("print", F.explode(keys).alias("key"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"key": np.zeros(0, np.int64), "print": np.zeros(0, np.int64)})
        for batch in (*batches, None):
            rows = rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            if batch is not None:  # the last key may go on in the next batch
                open_key = rows["key"] == rows["key"].iloc[-1] if len(rows) else rows["key"] == 0
                rows, rest = rows[~open_key], rows[open_key]
            if len(rows) > 1:
                values = rows["print"].to_numpy()
                a, b = near_pairs(rows["key"].to_numpy(), values.view(np.uint64), max_bits)
                root = spanning(a, b, len(values))
                own = np.flatnonzero(root != np.arange(len(values)))
                yield pd.DataFrame({"a": values[root[own]], "b": values[own]})

    return spread.repartition("key").sortWithinPartitions("key").select("key", "print").mapInPandas(search, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int, max_bits: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` bits at most are linked, and
    ``component_id`` is the smallest key that links lead to.  Documents without words, null
    texts among them, share fingerprint 0 and are linked like any others.  Equal
    fingerprints are folded first, so copies are never paired.
    """

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = fingerprints(batch["text"].tolist(), shingle_words)
            yield pd.DataFrame({"key": batch["key"], "print": found.view(np.int64)})

    kind = documents.schema[key].dataType.simpleString()
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = stored(source.mapInPandas(compute, f"key {kind}, print long"), "fingerprints")
    distinct = marked.groupBy("print").agg(F.min("key").alias("first"))
    groups = components(near_links(distinct.select("print"), max_bits))
    joined = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("group")
    )
    smallest = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    of_print = stored(joined.join(smallest, "group").select("print", "component_id"), "fingerprint-groups")
    return marked.join(of_print, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return near_duplicates(read(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
