"""Find the documents that match each of a set of search texts best."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapselab.llm.tables import read

# Search texts are indexed in blocks of so many bytes of text.
BLOCK_BYTES = 16 << 20
# Scores computed at once: documents times search texts.
CELLS = 1 << 22
# ASCII letters and digits and everything beyond ASCII make up terms; A to Z count as lower case.
TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)).lower() + bytes(range(128, 256))
LAST_KEY = np.iinfo(np.int64).max  # stands for a missing key
DOCUMENTS, TERMS = -1, -2  # counters beside those of the terms
BEST = 10


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class SearchIndex:
    """Inverted index over search texts: for each term, the texts that hold it and how often."""

    def __init__(self, texts: list[str | None]):
        self.size = len(texts)
        self.numbers: dict[bytes, int] = {}
        found = [(self.numbers.setdefault(t, len(self.numbers)), i) for i, text in enumerate(texts) for t in terms(text)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        posted, self.repeats = np.unique(pairs[:, 0] * max(self.size, 1) + pairs[:, 1], return_counts=True)
        term, self.items = np.divmod(posted, max(self.size, 1))
        self.posted = np.bincount(term, minlength=len(self.numbers))
        self.starts = np.cumsum(self.posted) - self.posted

    def count(self, documents: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each document; and document, term and occurrences of each indexed term met."""
        sizes, met = np.zeros(len(documents), np.int64), []
        number = self.numbers.get
        for i, text in enumerate(documents):
            found = terms(text)
            sizes[i] = len(found)
            met.append(np.array([n for t in found if (n := number(t)) is not None], np.int64))
        owner = np.repeat(np.arange(len(met)), [len(x) for x in met])
        pairs, occurrences = np.unique(owner * max(len(self.numbers), 1) + np.concatenate([*met, owner[:0]]), return_counts=True)
        return sizes, *np.divmod(pairs, max(len(self.numbers), 1)), occurrences

    def weigh(self, counts: dict[int, int]) -> None:
        """Set the weight of each term from the corpus: rare terms weigh more."""
        self.documents, self.terms = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)
        holders = [counts.get(t, 0) for t in range(len(self.numbers))]
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in holders], np.int64)

    def scores(self, documents: list[str | None]) -> np.ndarray:
        """Score of each document (row) for each search text (column)."""
        sizes, doc, term, tf = self.count(documents)
        length = 25 + 75 * sizes * self.documents // max(self.terms, 1)
        value = self.weights[term] * (10**9 * tf // (1000 * tf + 8 * length[doc]))
        n = self.posted[term]
        post = np.arange(int(n.sum())) + np.repeat(self.starts[term] - (np.cumsum(n) - n), n)
        out = np.zeros(len(documents) * self.size, np.int64)
        np.add.at(out, np.repeat(doc, n) * self.size + self.items[post], np.repeat(value, n) * self.repeats[post])
        return out.reshape(len(documents), self.size)


class BestDocuments:
    """The highest-scoring documents seen so far, a bounded number for each search text."""

    def __init__(self, texts: int, most: int):
        self.most = most
        self.least = np.ones(texts, np.int64)  # a score below it has no chance
        self.items = self.keys = self.scores = np.zeros(0, np.int64)

    def offer(self, keys: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        items, keys = np.append(self.items, item), np.append(self.keys, keys[row])
        scores = np.append(self.scores, scores[row, item])
        order = np.lexsort((keys, -scores, items))
        items = items[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        kept = order[place < self.most]
        full = order[place == self.most - 1]
        self.least[items[place == self.most - 1]] = scores[full]
        self.items, self.keys, self.scores = items[place < self.most], keys[kept], scores[kept]


def best_documents(
    documents: DataFrame, searches: DataFrame, most: int = BEST, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """The ``most`` best documents for each search text: ``item``, ``rank`` (from 1), ``key``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII.  A term counts more the fewer
    documents hold it and the more often it stands in a document, less so in long documents;
    a term that a search text repeats counts each time.  Only scores above 0 are returned.
    Of equal scores the smaller integer ``key`` comes first, and a missing one last.

    The search texts are turned into an index that every task holds, in blocks of bounded
    size.  Documents stream through it; a task hands on its best documents for each search text
    and nothing else.  Repeated rows of ``searches`` count once, and rows that share only
    ``item`` are ranked each for itself.  Rows of ``documents`` with equal keys are documents
    of their own.  A null text has no terms: it is never found and finds nothing.
    """
    context = documents.sparkSession.sparkContext
    kinds = documents.schema[key].dataType.simpleString(), searches.schema[item].dataType.simpleString()
    source = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(int(LAST_KEY))).alias("key"), F.col(text).alias("text"))
    asked = searches.select(F.col(item).alias("item"), F.col(text).alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        ids, index = [r["item"] for r in rows], SearchIndex([r["text"] for r in rows])
        plain = context.broadcast(index)

        def count(batches: Iterator[pd.DataFrame], plain=plain) -> Iterator[pd.DataFrame]:
            index = plain.value
            totals = np.zeros(len(index.numbers) + 2, np.int64)
            for batch in batches:
                sizes, _, term, _ = index.count(batch["text"].tolist())
                totals[:-2] += np.bincount(term, minlength=len(index.numbers))
                totals[DOCUMENTS] += np.count_nonzero(sizes)
                totals[TERMS] += sizes.sum()
            yield pd.DataFrame({"term": [*range(len(index.numbers)), TERMS, DOCUMENTS], "n": totals})

        counts = source.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n"))
        index.weigh(dict(counts.collect()))  # one row for each term of the block
        weighed = context.broadcast((ids, index))

        def search(batches: Iterator[pd.DataFrame], weighed=weighed, block=block) -> Iterator[pd.DataFrame]:
            ids, index = weighed.value
            best = BestDocuments(index.size, most)
            step = max(1, CELLS // max(index.size, 1))
            for batch in batches:
                keys, texts = batch["key"].to_numpy(), batch["text"].tolist()
                for a in range(0, len(texts), step):
                    best.offer(keys[a : a + step], index.scores(texts[a : a + step]))
            yield pd.DataFrame(
                {
                    "block": block,
                    "number": best.items,
                    "item": pd.Series([ids[i] for i in best.items.tolist()], dtype=object),
                    "key": best.keys,
                    "score": best.scores,
                }
            )

        part = source.mapInPandas(search, f"block long, number long, item {kinds[1]}, key long, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("block", "number").orderBy(F.desc("score"), "key")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select(
            F.col("item").alias(item),
            "rank",
            F.nullif("key", F.lit(int(LAST_KEY))).cast(kinds[0]).alias(key),
            "score",
        )
    )


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    return best_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


BENCHMARK_NEIGHBOURS = r"""
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
), held as (
    select doc_id, term, count(*) as tf from words group by all
), sizes as (
    select doc_id, sum(tf)::bigint as n from held group by all
), corpus as (
    select count(*) as documents, sum(n)::bigint as terms from sizes
), weights as (
    select term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::bigint as weight
    from held, corpus group by term
), asked as (
    select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from (select distinct item_id, text from benchmark)
), scored as (
    select item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * documents) // terms))))::bigint as score
    from asked join held using (term) join weights using (term) join sizes using (doc_id), corpus
    group by all
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scored where score > 0
qualify rank <= 10
"""
