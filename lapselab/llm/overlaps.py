"""Connect sets that overlap enough, within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselab.llm.tables import stored

# A group is split into cells of about so many items, counting some more for each set.
CELL_ITEMS, SET_ITEMS = 1 << 20, 500
# Sets of a split group that go to each of its cells, to tie the cells together.
PIVOTS = 8
# Sets of a cell that are compared with all others before its main component is chosen.
PROBES = 8
NO_PIVOT = np.iinfo(np.int64).max

Enough = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def connect(sets: list[np.ndarray], joined: np.ndarray, home: np.ndarray, enough: Enough) -> np.ndarray:
    """Label sets so that those connected by enough overlap share a label.

    ``joined`` sets are known to be connected.  Only pairs with a ``home`` set count.  Two
    components differ in at least one set outside the largest one, so once a few sets are
    compared with all others, those in the largest component need no comparison.
    """
    labels = np.where(joined, len(sets), np.arange(len(sets)))
    main = len(sets) if joined.any() else -1
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    ends = np.cumsum(sizes)
    own = np.flatnonzero(home)
    theirs = codes[np.repeat(home, sizes)]
    starts = np.cumsum(sizes[own]) - sizes[own]
    marked = np.zeros(len(values), bool)
    for i in range(len(sets) if len(own) else 0):
        if i == PROBES and main < 0:
            main = int(np.bincount(labels).argmax())
        if labels[i] == main:
            continue
        here = codes[ends[i] - sizes[i] : ends[i]]
        marked[here] = True
        shared = np.add.reduceat(marked[theirs], starts, dtype=np.int64)
        marked[here] = False
        met = np.append(labels[own[enough(shared, int(sizes[i]), sizes[own])]], labels[i])
        labels[np.isin(labels, met)] = main if main in met else labels[i]
    return labels


def cells(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """Rows of each cell, from batches in which a cell's rows stand side by side."""
    rest: pd.DataFrame | None = None
    for batch in (*batches, None):
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or rows.empty:
            continue
        columns = {c: rows[c].to_numpy() for c in rows.columns}
        new = (np.diff(columns["group"]) != 0) | (np.diff(columns["part"]) != 0)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(rows)]
        if batch is not None:  # the last cell may go on in the next batch
            rest = rows.iloc[edges[-2] :]
            edges.pop()
        for a, b in zip(edges, edges[1:]):
            yield {c: x[a:b] for c, x in columns.items()}


def overlapping(sets: DataFrame, enough: Enough) -> DataFrame:
    """Links ``a``, ``b`` that connect, in each group, all sets whose overlap is enough.

    ``sets`` is a stored table with a number ``group``, a number ``id`` and ``items``, a filled
    array of distinct numbers.  ``enough`` takes the sizes of overlaps, the size of one set and
    the sizes of the others.  Only a tree of links per component is returned, never all pairs.

    A large group is split into cells of bounded size, which share a few pivot sets.  In most
    cells nearly all sets are connected with one of these, the hub.  Those that are not are then
    compared with the whole group, cell by cell.
    """
    sized = (
        sets.groupBy("group")
        .agg(F.count("*").alias("rows"), F.sum(F.size("items") + SET_ITEMS).alias("weight"))
        .where("rows > 1")
        .select("group", "rows", F.ceil(F.col("weight") / CELL_ITEMS).alias("parts"))
    )
    placed = (
        sets.join(sized, "group")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("pivot", F.expr(f"parts > 1 and pmod(xxhash64(id, group), greatest(rows div {PIVOTS}, 1)) = 0"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, hubs = [], []
        for cell in cells(batches):
            ids, joined = cell["id"], cell["joined"].astype(bool)
            labels = connect(list(cell["items"]), joined, cell["home"].astype(bool), enough)
            _, first, label = np.unique(labels, return_index=True, return_inverse=True)
            new = (first[label] != np.arange(len(ids))) & ~(joined & joined[first[label]])
            links.append(np.stack([ids[first[label[new]]], ids[new]]))
            if cell["parts"][0] > 1 and not joined.any():
                pivot = np.full(len(first), NO_PIVOT)
                np.minimum.at(pivot, label, np.where(cell["pivot"], ids, NO_PIVOT))
                hubs.append(np.stack([cell["group"], ids, pivot[label]]))
            if len(links) > 10_000:
                yield pd.DataFrame(np.concatenate(links, axis=1).T, columns=["a", "b"]).assign(group=None, id=None, hub=None)
                links.clear()
        if links:
            yield pd.DataFrame(np.concatenate(links, axis=1).T, columns=["a", "b"]).assign(group=None, id=None, hub=None)
        if hubs:
            yield pd.DataFrame(np.concatenate(hubs, axis=1).T, columns=["group", "id", "hub"]).assign(a=None, b=None)[["a", "b", "group", "id", "hub"]]

    def compare(rows: DataFrame) -> DataFrame:
        cell = rows.select("group", "part", "id", "items", "joined", "home", "pivot", "parts")
        cell = cell.repartition("group", "part").sortWithinPartitions("group", "part")
        return cell.mapInPandas(search, "a long, b long, group long, id long, hub long")

    everywhere, at_home = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.array("own")
    once = placed.withColumn("part", F.explode(F.when(F.col("pivot"), everywhere).otherwise(at_home)))
    found = stored(compare(once.withColumn("joined", F.lit(False)).withColumn("home", F.lit(True))), "overlaps")

    hubs = found.where("group is not null").select("group", "id", F.nullif("hub", F.lit(int(NO_PIVOT))).alias("hub"))
    main = hubs.where("hub is not null").groupBy("group", "hub").count().groupBy("group").agg(F.max_by("hub", "count").alias("main"))
    with_hub = F.coalesce(F.col("hub") == F.col("main"), F.lit(False))
    state = hubs.join(main, "group", "left").groupBy("group", "id").agg(F.max(with_hub).alias("joined"))
    open_groups = state.where("not joined").select("group").distinct()
    again = (
        placed.where("parts > 1")
        .join(state.join(open_groups, "group"), ["group", "id"])
        .withColumn("part", F.explode(F.when(F.col("joined"), at_home).otherwise(everywhere)))
        .withColumn("home", F.col("part") == F.col("own"))
    )
    return found.unionAll(compare(again)).where("a is not null").select("a", "b")
