"""Find test items that leaked into training documents, also edited ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.tables import read

# Test items are searched for in blocks of so many bytes of text.
BLOCK_BYTES = 16 << 20
# ASCII characters other than letters and digits end a word.
WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
SEED_WORDS = 2


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(WORDS).split()


class TestItems:
    """Test items as word numbers, with their seeds: runs of SEED_WORDS words.

    An alignment worth ``n`` points holds at least ``n - 1`` pairs of neighbouring words
    unchanged: every break between its runs of equal words costs a point.
    """

    __test__ = False

    def __init__(self, items: list[tuple[object, str | None]], similarity: float):
        self.ids, texts = [], []
        for item, text in items:
            if found := words(text):
                self.ids.append(item)
                texts.append(found)
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1)}
        self.texts = [np.array([self.numbers[w] for w in t], np.int64) for t in texts]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.points = np.ceil(self.sizes * similarity - 1e-9).astype(np.int64)  # an alignment needs so many
        keys = [self.seeds(t) for t in self.texts]
        self.owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        self.at = np.concatenate([np.arange(len(k)) for k in keys] or [np.zeros(0, np.int64)])
        self.keys = np.concatenate(keys or [np.zeros(0, np.int64)])
        self.sort()

    def sort(self) -> None:
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.owner, self.at = self.keys[order], self.owner[order], self.at[order]
        self.distinct = np.unique(self.keys)

    def seeds(self, text: np.ndarray) -> np.ndarray:
        """A number for the words from each place on; 0 where one is in no test item."""
        n = min(SEED_WORDS, len(text))
        base = len(self.numbers) + 1
        out, whole = np.zeros(max(len(text) - n + 1, 0), np.int64), np.ones(max(len(text) - n + 1, 0), bool)
        for k in range(n):
            part = text[k : k + len(out)]
            out = out * base + part
            whole &= part > 0
        return np.where(whole, out, 0)

    def number(self, text: str | None) -> np.ndarray:
        found = words(text)
        return np.fromiter((self.numbers.get(w, 0) for w in found), np.int64, len(found))

    def met(self, text: np.ndarray) -> np.ndarray:
        """Places in ``text`` where a seed starts."""
        keys = self.seeds(text)
        some = np.flatnonzero(keys)
        if not some.size or not self.distinct.size:
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.distinct, keys[some]), len(self.distinct) - 1)
        return some[self.distinct[at] == keys[some]]

    def keep_rare(self, counts: dict[int, int]) -> None:
        """Keep the rarest seeds of each item, so many that every alignment worth enough holds one."""
        n = np.array([counts.get(k, 0) for k in self.keys.tolist()], np.int64)
        order = np.lexsort((n, self.owner))
        owner = self.owner[order]
        place = np.arange(len(order)) - np.searchsorted(owner, owner)
        spare = np.maximum(self.points - 2, 0)  # of the n - 1 unchanged pairs, all but one
        rare = order[place < (np.bincount(owner, minlength=len(self.sizes)) - spare)[owner]]
        self.keys, self.owner, self.at = self.keys[rare], self.owner[rare], self.at[rare]
        self.sort()

    def candidates(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """Items that may be in ``text``, each with the stretch of words to align it with."""
        places = self.met(text)
        if not places.size:
            return []
        keys = self.seeds(text)[places]
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        n = high - low
        entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        item, start = self.owner[entry], np.repeat(places, n) - self.at[entry]
        order = np.lexsort((start, item))
        item, start = item[order], start[order]
        sizes = self.sizes[item]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (np.diff(start) > sizes[1:])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(item)) - 1
        out = []
        for a, b in zip(first.tolist(), last.tolist()):
            size, points = int(sizes[a]), int(self.points[item[a]])
            slack = size - points  # more added words would cost too many points
            begin, end = max(int(start[a]) - slack, 0), int(start[b]) + size + slack
            if np.isin(self.texts[item[a]], text[begin:end]).sum() >= points:
                out.append((int(item[a]), begin, end))
        return out


def align(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smith-Waterman scores of (item, stretch) pairs, as a share of the item's own score.

    An equal word gives one point; a changed, added or missing one takes one.
    """
    scores = np.zeros(len(pairs))
    order = sorted(range(len(pairs)), key=lambda i: (len(pairs[i][0]), len(pairs[i][1])))
    while order:
        longest = [len(pairs[order[-1]][k]) for k in (0, 1)]
        n = max(1, min(len(order), (1 << 22) // (max(longest) * 8)))
        now, order = order[-n:], order[:-n]
        item = np.full((n, max(len(pairs[i][0]) for i in now)), -1, np.int64)
        text = np.full((n, max(len(pairs[i][1]) for i in now)), -2, np.int64)
        for row, i in enumerate(now):
            item[row, : len(pairs[i][0])] = pairs[i][0]
            text[row, : len(pairs[i][1])] = pairs[i][1]
        steps = np.arange(text.shape[1], dtype=np.int32)
        before = np.zeros(text.shape, np.int32)
        best = np.zeros(n, np.int32)
        for k in range(item.shape[1]):
            diagonal = np.where(text == item[:, k : k + 1], 1, -1).astype(np.int32)
            diagonal[:, 1:] += before[:, :-1]
            here = np.maximum(np.maximum(diagonal, before - 1), 0)
            before = np.maximum.accumulate(here + steps, axis=1) - steps
            best = np.maximum(best, before.max(axis=1))
        scores[now] = best / np.array([len(pairs[i][0]) for i in now])
    return scores


def leaked_items(
    documents: DataFrame, items: DataFrame, similarity: float = 0.5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document and test item found in it: ``key``, ``item_id``, ``similarity``.

    Words are compared without case and punctuation.  Of every item, the word pairs that are
    rarest in the documents lead to places where the item may stand, and an alignment there
    scores how much of it does.  So many pairs are used that no edited copy which reaches
    ``similarity`` is missed.  An item of two words has to stand there whole, and one of a
    single word has to be the whole text.

    Items are searched for in blocks of bounded size, so any number of them will do.  Items
    without words are never found, nor are documents without text.  No items give no rows.
    """
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((documents, key), (items, "item_id")))
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    context = documents.sparkSession.sparkContext
    found = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        block_items = TestItems([tuple(r) for r in chosen.distinct().collect()], similarity)
        every = context.broadcast(block_items)

        def count(batches: Iterator[pd.DataFrame], every=every) -> Iterator[pd.DataFrame]:
            tests, n = every.value, defaultdict(int)
            for batch in batches:
                for value in batch["text"]:
                    numbers = tests.number(value)
                    for seed in np.unique(tests.seeds(numbers)[tests.met(numbers)]).tolist():
                        n[seed] += 1
            yield pd.DataFrame({"seed": list(n.keys()), "n": list(n.values())}, dtype="int64")

        met = source.select("text").mapInPandas(count, "seed long, n long").groupBy("seed").agg(F.sum("n"))
        block_items.keep_rare(dict(met.collect()))  # at most one row for each seed of the block
        rare = context.broadcast(block_items)

        def search(batches: Iterator[pd.DataFrame], rare=rare) -> Iterator[pd.DataFrame]:
            tests = rare.value
            for batch in batches:
                owners, pairs = [], []
                for doc, value in zip(batch["key"], batch["text"]):
                    numbers = tests.number(value)
                    for item, start, end in tests.candidates(numbers):
                        owners.append((doc, tests.ids[item]))
                        pairs.append((tests.texts[item], numbers[start:end]))
                rows = pd.DataFrame(owners, columns=["key", "item_id"]).assign(similarity=align(pairs))
                yield rows[rows["similarity"] >= similarity]

        part = source.mapInPandas(search, f"key {kind}, item_id {item_kind}, similarity double")
        found = part if found is None else found.unionAll(part)
    return found.groupBy("key", "item_id").agg(F.max("similarity").alias("similarity")).withColumnRenamed("key", key)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return leaked_items(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
