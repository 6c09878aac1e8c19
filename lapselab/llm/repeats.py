"""Remove passages that also stand in an earlier document, found with run-length indexes."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapselab.llm.run_index import RunIndex
from lapselab.llm.tables import read, stored
from lapselab.session import new_workspace, shared_dir

MATCH_BYTES = 50
ANCHOR_BYTES = 16
# Documents are handled in chunks of about so many bytes of text.
CHUNK_BYTES = 4 << 20
# Files that the texts are stored in at most; each then holds several chunks.
MOST_BUCKETS = 50_000
# Anchors that were first met within so many bytes of each other share a route.
ROUTE_BYTES = 128
# An index holds whole routes of about so many bytes, and never two routes beyond that.
INDEX_BYTES = 1 << 20
# Around anchors that occur more often, strings meet one by one: an index of all would grow with the corpus.
CROWD = 4096
CROWDED = 0  # their route
# Longer stretches of text around anchors are cut, with an overlap that no match exceeds.
LONGEST = 320
# Anchors are searched for in stretches of so many bytes, which stay in a processor's cache.
STRETCH = 1 << 17
NOBODY = np.iinfo(np.int64).max
RESULT = {"key": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}


def anchors(text: bytes, ends: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors in joined documents that end at ``ends``.

    Of the ANCHOR_BYTES-byte strings inside each window of ``match`` bytes, the one with the
    smallest hash is an anchor.  The choice depends on the window alone, so equal windows
    have equal anchors.
    """
    per_window = match - ANCHOR_BYTES + 1
    places, hashes = [], []
    whole = np.frombuffer(text, np.uint8)
    for start in range(0, max(len(text) - match + 1, 0), STRETCH):
        x = whole[start : start + STRETCH + match - 1].astype(np.uint64)
        for shift in (1, 2, 4):
            x = x[:-shift] | (x[shift:] << np.uint64(8 * shift))
        h = x[:-8] * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
        h += x[8:]
        for factor in (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F):
            h *= np.uint64(factor)
            h ^= h >> np.uint64(32)
        least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
        span = 1
        while span < per_window:
            step = min(span, per_window - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        at = np.unique(at[np.flatnonzero(np.diff(at, prepend=-1))])
        places.append(at + start)
        hashes.append(h[at])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, first = np.unique(np.concatenate(places), return_index=True)
    inside = at + ANCHOR_BYTES <= ends[np.searchsorted(ends, at, "right")]
    return at[inside], np.concatenate(hashes)[first][inside]


def joined(chunk: pd.DataFrame) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Keys, joined texts and text ends of a chunk's documents in order of their keys."""
    order = np.lexsort((chunk["text"].map(len), chunk["key"]))
    texts = chunk["text"].to_numpy()[order]
    return order, b"".join(texts), np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))


def pieces(
    text: bytes, ends: np.ndarray, keys: np.ndarray, places: np.ndarray, routes: np.ndarray, match: int
) -> tuple[list[tuple[int, bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """The stretches around shared anchors where a repeated passage may lie.

    Neighbouring anchors of one route make up one stretch.  Equal stretches are folded: the
    distinct ones, and for each occurrence its number among them, start and document.
    """
    order = np.argsort(places, kind="stable")
    places, routes = places[order], routes[order]
    doc = np.searchsorted(ends, places, "right")
    start = np.maximum(places - (match - ANCHOR_BYTES), np.concatenate([[0], ends])[doc])
    stop = np.minimum(places + match, ends[doc])
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(routes) != 0) | (start[1:] > stop[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places))[: len(first)] - 1
    start, stop, doc = start[first], stop[last], doc[first]
    step = LONGEST - match + 1
    cuts = np.maximum(-(-(stop - start - match + 1) // step), 1)
    nth = np.arange(int(cuts.sum())) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    start, stop, doc, routes = (np.repeat(x, cuts) for x in (start, stop, doc, routes[first]))
    start = start + nth * step
    stop = np.minimum(start + LONGEST, stop)
    numbers: dict[tuple[int, bytes], int] = {}
    of = [
        numbers.setdefault((route, text[a:b]), len(numbers))
        for route, a, b in zip(routes.tolist(), start.tolist(), stop.tolist())
    ]
    return list(numbers), np.array(of, np.int64), start, doc


def crowded_strings(
    text: bytes, ends: np.ndarray, places: np.ndarray, match: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``match``-byte strings around crowded anchors, equal ones folded.

    Returns 128-bit hashes of the distinct ones, and for each occurrence its number among
    them, start and document.
    """
    doc = np.searchsorted(ends, places, "right")
    start = np.maximum(places - (match - ANCHOR_BYTES), np.concatenate([[0], ends])[doc])
    stop = np.minimum(places, ends[doc] - match) + 1
    some = start < stop
    edges = np.zeros(len(text) + 1 if some.any() else 0, np.int32)
    np.add.at(edges, start[some], 1)
    np.add.at(edges, stop[some], -1)
    at = np.flatnonzero(np.cumsum(edges) > 0)
    hashes = np.zeros((len(at), 2), np.uint64)
    for a in range(0, len(at), STRETCH):
        strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), match)[at[a : a + STRETCH]]
        numbers = np.pad(strings, ((0, 0), (0, -match % 8))).view("<u8")
        for k, factor in enumerate((0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)):
            h = np.full(len(numbers), factor, np.uint64)
            for part in numbers.T:
                h = (h ^ part) * np.uint64(factor)
                h ^= h >> np.uint64(32)
            hashes[a : a + STRETCH, k] = h
    order, new = alike(hashes)
    of = np.empty(len(at), np.int64)
    of[order] = np.cumsum(new) - 1
    return hashes[order[new]], of, at, np.searchsorted(ends, at, "right")


def alike(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes side by side, and where in it a new one begins."""
    order = np.lexsort((hashes[:, 1], hashes[:, 0]))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]).any(axis=1)
    return order, new


def earliest_holders(
    routes: np.ndarray, texts: list[bytes], first: np.ndarray, last: np.ndarray, match: int
) -> list[np.ndarray]:
    """For each place of each text, the earliest document with the ``match`` bytes from there on.

    ``first`` and ``last`` are the documents at either end of those that hold a text.
    """
    numbers: dict[tuple[int, bytes], int] = {}
    of = np.array([numbers.setdefault(x, len(numbers)) for x in zip(routes.tolist(), texts)], np.int64)
    owner, distinct = np.full(len(numbers), NOBODY), list(numbers)
    np.minimum.at(owner, of, first)
    # A route with a single text, or a single document, has nothing to be matched.
    _, route, count = np.unique(np.array([r for r, _ in distinct], np.int64), return_inverse=True, return_counts=True)
    low, high = np.full(len(count), NOBODY), np.full(len(count), -NOBODY)
    np.minimum.at(low, route[of], first)
    np.maximum.at(high, route[of], last)
    several = np.flatnonzero((count > 1)[route] & (low < high)[route])
    holders = [np.full(max(len(t) - match + 1, 0), o) for (_, t), o in zip(distinct, owner.tolist())]
    for part in indexed_together(several, route, np.array([len(t) for _, t in distinct])):
        chosen = [distinct[i][1] for i in part.tolist()]
        found = RunIndex(chosen, owner[part], match).earliest(chosen, NOBODY)
        at = 0
        for i, text in zip(part.tolist(), chosen):
            holders[i] = found[at : at + len(holders[i])]
            at += len(text)
    return [holders[i] for i in of.tolist()]


def indexed_together(chosen: np.ndarray, route: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Deal the chosen texts to indexes of about INDEX_BYTES, all texts of a route to one."""
    if not len(chosen):
        return []
    chosen = chosen[np.argsort(route[chosen], kind="stable")]
    begins = np.diff(route[chosen], prepend=-1) != 0
    total = np.cumsum(sizes[chosen])
    nth = total[np.maximum.accumulate(np.arange(len(chosen)) * begins)] // INDEX_BYTES  # told by a route's first text
    return np.split(chosen, np.flatnonzero(np.diff(nth)) + 1)


def packed(frame: dict[str, np.ndarray]) -> dict[str, bytes]:
    return {name: values.tobytes() for name, values in frame.items()}


def unrepeated(
    documents: DataFrame,
    match: int = MATCH_BYTES,
    key: str = "doc_id",
    text: str = "text",
    whole_rows: bool = False,
    whole_characters: bool = False,
) -> DataFrame:
    """Cut out every byte covered by a ``match``-byte string that also starts in an earlier document.

    Earlier means a smaller integer ``key``; rows with equal keys count as one document, and
    rows with a null key come last.  Strings are judged on the given texts, as UTF-8 bytes,
    and never reach across documents.  Returns ``key``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that are left.  A null text
    is an empty one.  With ``whole_rows``, a struct ``row`` holds the other columns of each
    document, which spares a join of the texts.  With ``whole_characters``, a character that
    a cut would split goes as a whole.

    1. Each document is reduced to its anchors, and equal anchors meet by hash, one of each
       chunk for all that the chunk holds.
    2. The stretches around anchors that occur twice are routed by where the anchor was first
       met, so a copied passage travels in one piece.  Equal stretches of a chunk are folded.
    3. The stretches of a route are put into a run-length index, and matching statistics of
       each against all of them name the earliest document for every string.  Strings around
       very common anchors meet by their own hashes instead, so no index outgrows a task.
    4. Each chunk cuts what an earlier document holds.

    The texts are stored once, bucketed by chunk, so no later step shuffles them.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    source = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(int(NOBODY))).alias("key"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
        *([F.struct(*[c for c in documents.columns if c != text]).alias("row")] if whole_rows else []),
    )
    size = source.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    buckets = min(chunks, MOST_BUCKETS)
    name = f"chunks_{uuid.uuid4().hex}"
    (
        source.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks)))
        .repartition(buckets, "chunk")
        .write.bucketBy(buckets, "chunk")
        .option("path", new_workspace(spark, "chunks"))
        .saveAsTable(name)
    )
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name; the files stay for the steps below
    table = rows.select("chunk", "key", "text")

    def find_anchors(chunk: pd.DataFrame) -> pd.DataFrame:
        _, whole, ends = joined(chunk)
        places, hashes = anchors(whole, ends, match)
        _, first, of, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        again = np.ones(len(places), bool)
        again[first] = False
        number = int(chunk["chunk"].iloc[0])
        twins = packed({"places": places[again].astype("<u4"), "firsts": places[first[of[again]]].astype("<u4")})
        places, hashes = places[first], hashes[first]
        part = (hashes % np.uint64(chunks)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        rows = [
            {"part": int(part[x[0]]), "chunk": number}
            | packed(
                {
                    "hashes": (hashes[x] >> np.uint64(32)).astype("<u4"),
                    "places": places[x].astype("<u4"),
                    "counts": counts[x].astype("<u4"),
                }
            )
            for x in np.split(order, cuts[1:])
            if len(x)
        ]
        if again.any():
            rows.append({"part": number, "chunk": number} | twins)
        return pd.DataFrame(rows, columns=["part", "chunk", "hashes", "places", "counts", "firsts"])

    def find_shared(rows: pd.DataFrame) -> pd.DataFrame:
        twins = rows.loc[rows["firsts"].notna(), ["chunk", "places", "firsts"]]
        rows = rows[rows["firsts"].isna()].sort_values("chunk")
        hashes = np.frombuffer(b"".join(rows["hashes"]), "<u4")
        places = np.frombuffer(b"".join(rows["places"]), "<u4").astype(np.int64)
        counts = np.frombuffer(b"".join(rows["counts"]), "<u4").astype(np.int64)
        chunk = np.repeat(rows["chunk"].to_numpy(np.int64), rows["hashes"].map(len).to_numpy(np.int64) // 4)
        order = np.argsort(hashes, kind="stable")  # keeps the order of chunks and places
        new = np.diff(hashes[order].astype(np.int64), prepend=-1) != 0
        first = order[np.maximum.accumulate(np.arange(len(order)) * new)]
        total = np.bincount(np.cumsum(new) - 1, counts[order])[np.cumsum(new) - 1]
        twice = total > 1
        order, first, total = order[twice], first[twice], total[twice]
        route = (chunk[first] * 1_000_003 + places[first] // ROUTE_BYTES) * 0x5851F42D4C957F2D & 0xFFFFFFFF
        route[total > CROWD] = CROWDED
        at = np.lexsort((places[order], chunk[order]))
        order, route = order[at], route[at]
        cuts = np.flatnonzero(np.diff(chunk[order], prepend=-1))
        out = [
            {"chunk": int(chunk[order[x[0]]])} | packed({"places": places[order[x]].astype("<u4"), "routes": route[x].astype("<u4")})
            for x in np.split(np.arange(len(order)), cuts[1:])
            if len(x)
        ]
        columns = ["chunk", "places", "routes", "firsts"]
        return pd.DataFrame(out + twins.to_dict("records"), columns=columns)

    def chunk_pieces(chunk: pd.DataFrame, shared: pd.DataFrame):
        order, whole, ends = joined(chunk)
        keys = chunk["key"].to_numpy()[order]
        twin = shared["firsts"].notna()
        places, again = (np.frombuffer(b"".join(shared["places"][x]), "<u4").astype(np.int64) for x in (~twin, twin))
        routes = np.frombuffer(b"".join(shared["routes"][~twin]), "<u4").astype(np.int64)
        firsts = np.frombuffer(b"".join(shared["firsts"][twin]), "<u4").astype(np.int64)
        by_place = np.argsort(places)
        routes = np.concatenate([routes, routes[by_place[np.searchsorted(places[by_place], firsts)]]])
        places = np.concatenate([places, again])
        crowded = routes == CROWDED
        strings = crowded_strings(whole, ends, places[crowded], match)
        return order, whole, ends, keys, pieces(whole, ends, keys, places[~crowded], routes[~crowded], match), strings

    def first_and_last(n: int, of: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = np.full(n, NOBODY), np.full(n, -NOBODY)
        np.minimum.at(first, of, keys)
        np.maximum.at(last, of, keys)
        return first, last

    def by_part(part: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(part, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(part[order], prepend=-1))[1:]) if len(order) else []

    def send_pieces(chunk: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        columns = ["part", "chunk", "numbers", "routes", "first", "last", "sizes", "texts", "strings"]
        if chunk.empty or shared.empty:
            return pd.DataFrame(columns=columns)
        _, _, _, keys, (distinct, of, _, doc), (strings, string_of, _, string_doc) = chunk_pieces(chunk, shared)
        first, last = first_and_last(len(distinct), of, keys[doc])
        routes = np.array([r for r, _ in distinct], np.int64)
        part, number = routes % chunks, int(chunk["chunk"].iloc[0])
        rows = []
        for x in by_part(part):
            texts = [distinct[i][1] for i in x.tolist()]
            sizes = np.fromiter(map(len, texts), "<u4", len(texts))
            arrays = packed({"numbers": x.astype("<u4"), "routes": routes[x], "first": first[x], "last": last[x], "sizes": sizes})
            rows.append({"part": int(part[x[0]]), "chunk": number, "texts": b"".join(texts)} | arrays)
        first, last = first_and_last(len(strings), string_of, keys[string_doc])
        part = (strings[:, 0] % np.uint64(chunks)).astype(np.int64)
        for x in by_part(part):
            arrays = packed({"numbers": x.astype("<u4"), "first": first[x], "last": last[x], "strings": strings[x]})
            rows.append({"part": int(part[x[0]]), "chunk": number} | arrays)
        return pd.DataFrame(rows, columns=columns)

    def find_holders(rows: pd.DataFrame) -> pd.DataFrame:
        single = rows["strings"].notna()
        out = [f(x) for f, x in ((string_holders, rows[single]), (piece_holders, rows[~single])) if len(x)]
        return pd.DataFrame(sum(out, []), columns=["chunk", "numbers", "from", "to", "holders"])

    def string_holders(rows: pd.DataFrame) -> list[dict]:
        numbers = np.frombuffer(b"".join(rows["numbers"]), "<u4")
        first, last = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("first", "last"))
        order, new = alike(np.frombuffer(b"".join(rows["strings"]), np.uint64).reshape(-1, 2))
        holder = np.empty(len(order), np.int64)
        holder[order] = np.minimum.reduceat(first[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        chunk = np.repeat(rows["chunk"].to_numpy(), rows["numbers"].map(len) // 4)
        useful = np.flatnonzero(holder < last)
        split = (useful[x] for x in by_part(chunk[useful]))
        return [{"chunk": int(chunk[x[0]])} | packed({"numbers": numbers[x], "holders": holder[x]}) for x in split]

    def piece_holders(rows: pd.DataFrame) -> list[dict]:
        sizes = np.frombuffer(b"".join(rows["sizes"]), "<u4").astype(np.int64)
        numbers = np.frombuffer(b"".join(rows["numbers"]), "<u4")
        routes, first, last = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("routes", "first", "last"))
        whole, stops = b"".join(rows["texts"]), np.cumsum(sizes)
        texts = [whole[b - n : b] for b, n in zip(stops.tolist(), sizes.tolist())]
        holders = earliest_holders(routes, texts, first, last, match)
        counts = np.fromiter(map(len, holders), np.int64, len(holders))
        holder = np.concatenate(holders)
        piece = np.repeat(np.arange(len(holders)), counts)
        place = np.arange(len(holder)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Stretches of one holder, where some document of the chunk comes after it.
        new = (np.diff(piece, prepend=-1) != 0) | (np.diff(holder, prepend=-1) != 0)
        start = np.flatnonzero(new)
        stop = np.append(start[1:], len(holder))[: len(start)] - 1
        useful = holder[start] < last[piece[start]]
        start, stop = start[useful], stop[useful]
        chunk = np.repeat(rows["chunk"].to_numpy(), rows["numbers"].map(len) // 4)[piece[start]]
        order = np.argsort(chunk, kind="stable")
        out = []
        for x in np.split(order, np.flatnonzero(np.diff(chunk[order], prepend=-1))[1:]):
            if len(x):
                spans = {"numbers": numbers[piece[start[x]]], "from": place[start[x]].astype("<u4"), "to": place[stop[x]].astype("<u4")}
                out.append({"chunk": int(chunk[x[0]])} | packed(spans | {"holders": holder[start[x]]}))
        return out

    def cut(documents: pa.Table, found: pa.Table) -> pa.Table:
        chunk, found = documents.select(["chunk", "key", "text"]).to_pandas(), found.to_pandas()
        shared, spans = found[found["places"].notna()], found[found["from"].notna()]
        singles = found[found["holders"].notna() & found["from"].isna()]
        order, whole, ends, keys, (distinct, of, at, doc), (strings, string_of, string_at, string_doc) = chunk_pieces(chunk, shared)
        edges = np.zeros(len(whole) + 1, np.int32)
        if len(spans):
            number, start, stop = (np.frombuffer(b"".join(spans[c]), "<u4").astype(np.int64) for c in ("numbers", "from", "to"))
            holder = np.frombuffer(b"".join(spans["holders"]), np.int64)
            by_number = np.argsort(of, kind="stable")
            low, high = np.searchsorted(of[by_number], number), np.searchsorted(of[by_number], number, "right")
            n = high - low
            span = np.repeat(np.arange(len(number)), n)
            copy = by_number[np.arange(int(n.sum())) + np.repeat(low - (np.cumsum(n) - n), n)]
            later = keys[doc[copy]] > holder[span]
            span, copy = span[later], copy[later]
            np.add.at(edges, at[copy] + start[span], 1)
            np.add.at(edges, at[copy] + stop[span] + match, -1)
        if len(singles):
            holder = np.full(len(strings), NOBODY)
            holder[np.frombuffer(b"".join(singles["numbers"]), "<u4")] = np.frombuffer(b"".join(singles["holders"]), np.int64)
            later = string_at[keys[string_doc] > holder[string_of]]
            edges[later] += 1
            edges[later + match] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        left = np.frombuffer(whole, np.uint8)
        if whole_characters and gone.any():
            begins = np.append((left & 0xC0) != 0x80, True)
            begins[ends] = begins[0] = True
            begins = np.flatnonzero(begins)
            gone = np.repeat(np.logical_or.reduceat(gone, begins[:-1]), np.diff(begins))
        results = []
        for k, a, b in zip(keys.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            mask = gone[a:b]
            removed = int(np.count_nonzero(mask))
            runs = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + mask[0]) if removed else 0
            results.append((k, b - a, removed, runs, left[a:b][~mask].tobytes() if removed else whole[a:b]))
        columns = zip(RESULT.items(), zip(*results) if results else [[]] * len(RESULT))
        out = pa.table({name: pa.array(values, kind) for (name, kind), values in columns})
        return out.append_column("row", documents["row"].take(order)) if whole_rows else out

    met_columns = "part long, chunk long, hashes binary, places binary, counts binary, firsts binary"
    met = table.groupBy("chunk").applyInPandas(find_anchors, met_columns)
    shared = stored(met.groupBy("part").applyInPandas(find_shared, "chunk long, places binary, routes binary, firsts binary"), "shared-anchors")
    sent = table.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInPandas(
        send_pieces,
        "part long, chunk long, numbers binary, routes binary, first binary, last binary, sizes binary, texts binary, strings binary",
    )
    holders = stored(
        sent.groupBy("part").applyInPandas(find_holders, "chunk long, numbers binary, from binary, to binary, holders binary"),
        "holders",
    )
    found = shared.unionByName(holders, allowMissingColumns=True)
    schema = StructType.fromDDL("key long, n_bytes long, n_removed long, n_spans long, kept binary")
    if whole_rows:
        schema = schema.add(rows.schema["row"])
    result = rows.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(cut, schema)
    return result.withColumn("key", F.nullif("key", F.lit(int(NOBODY)))).withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's size, what earlier documents repeat of it, and a digest of the rest."""
    found = unrepeated(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
