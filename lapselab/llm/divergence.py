"""Measure how far the sources of each language differ in the terms they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapselab.llm.tables import read, stored

# ASCII letters and everything beyond ASCII make up terms; A to Z count as lower case.
TERM_BYTES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(128)).lower() + bytes(range(128, 256))
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Shares of terms are whole numbers of billionths, found three digits at a time so that no product outgrows a long.
STEP, STEPS = 1000, 3
# Terms that a task counts at once, and distinct terms and counts that it keeps before it hands them on.
BLOCK, DISTINCT_TERMS, KEPT_COUNTS = 1 << 20, 1 << 18, 1 << 21
# Rows of one prefix tree.
TREE_ROWS = 50_000
LOW = (1 << 32) - 1
COUNTS = "lang string, term string, holders long, marks array<long>, counts array<long>"


class Numbers(dict):
    """Numbers terms in order of their first appearance."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else order
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


class TermCounter:
    """Occurrences and holding documents of each term in each group of texts."""

    def __init__(self):
        self.groups: dict[tuple[str, int], int] = {}
        self.forget()

    def forget(self) -> None:
        self.terms, self.met, self.owner, self.waiting = Numbers(), [], [], 0
        self.found = [np.zeros(0, np.int64)] * 3  # group and term, occurrences, holders

    def add(self, lang: str, mark: int, text: bytes) -> None:
        terms = text.translate(TERM_BYTES).split()
        self.met.append(np.fromiter(map(self.terms.__getitem__, terms), np.int64, len(terms)))
        self.owner.append(self.groups.setdefault((lang, mark), len(self.groups)))
        self.waiting += len(terms)
        if self.waiting > BLOCK:
            self.count()

    def count(self) -> None:
        if self.waiting:
            document = np.repeat(np.arange(len(self.met)), [len(x) for x in self.met])
            pairs, n = np.unique((document << 32) | np.concatenate(self.met), return_counts=True)
            keys = (np.array(self.owner)[pairs >> 32] << 32) | (pairs & LOW)
            new = summed(keys, n, np.ones_like(n))
            self.found = summed(*[np.concatenate(x) for x in zip(self.found, new)])
        self.met, self.owner, self.waiting = [], [], 0

    def full(self) -> bool:
        return len(self.terms) > DISTINCT_TERMS or len(self.found[0]) > KEPT_COUNTS

    def rows(self) -> pa.RecordBatch:
        """One row for each language and term, with the counts of its groups."""
        self.count()
        keys, n, holders = self.found
        langs, marks = [g[0] for g in self.groups], np.array([g[1] for g in self.groups], np.int64)
        names = sorted(set(langs))
        lang = np.array([names.index(x) for x in langs], np.int64)[keys >> 32] if len(keys) else keys
        both = (lang << 32) | (keys & LOW)
        order = np.argsort(both, kind="stable")
        both = both[order]
        first = np.flatnonzero(np.diff(both, prepend=-1))
        terms = pa.array(list(self.terms), pa.binary()).cast(pa.string())
        group = keys[order] >> 32
        result = counted_rows(
            pa.array(names, pa.string()).take(pa.array(both[first] >> 32)),
            terms.take(pa.array(both[first] & LOW)),
            np.add.reduceat(holders[order], first) if len(first) else first,
            np.append(first, len(both)),
            marks[group] if len(group) else group,
            n[order],
        )
        self.forget()
        return result


def counted_rows(lang: pa.Array, term: pa.Array, holders: np.ndarray, ends: np.ndarray, marks: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    ends = pa.array(ends, pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int64())) for x in (marks, counts)]
    return pa.RecordBatch.from_arrays([lang, term, pa.array(holders, pa.int64()), *lists], ["lang", "term", "holders", "marks", "counts"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = TermCounter()
    for batch in batches:
        for lang, mark, text in zip(*(batch[c] for c in ("lang", "mark", "text"))):
            counter.add(lang.as_py(), mark.as_py(), text.as_buffer().to_pybytes())
            if counter.full():
                yield counter.rows()
    yield counter.rows()


def merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add up neighbouring rows of one language and term; sources are put in order of their marks."""
    new = np.ones(len(rows), bool)
    new[1:] = np.logical_or(*(pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy(zero_copy_only=False) for c in ("lang", "term")))
    first = np.flatnonzero(new)
    row = np.repeat(np.cumsum(new) - 1, pc.list_value_length(rows["marks"]).to_numpy())
    marks, source = np.unique(rows["marks"].flatten().to_numpy(), return_inverse=True)
    keys, n = summed(row * max(len(marks), 1) + source, rows["counts"].flatten().to_numpy())
    row, source = np.divmod(keys, max(len(marks), 1))
    ends = np.searchsorted(row, np.arange(len(first) + 1))
    at = pa.array(first)
    return counted_rows(rows["lang"].take(at), rows["term"].take(at), np.add.reduceat(rows["holders"].to_numpy(), first), ends, marks[source], n)


def common_terms(documents: DataFrame, least_documents: int) -> DataFrame:
    """Terms in enough documents of their language, with their counts in each source that uses them."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last term may go on in the next batch
        for batch in batches:
            if len(batch):
                rows = merged(batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0])
                rest = rows[-1:]
                yield rows[:-1].filter(pc.greater_equal(rows[:-1]["holders"], least_documents))
        if rest is not None:
            yield rest.filter(pc.greater_equal(rest["holders"], least_documents))

    counted = documents.mapInArrow(count_terms, COUNTS)
    return counted.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, COUNTS)


def share(n: str, total: str, terms: str) -> F.Column:
    """Smoothed share of a term, in billionths."""
    whole, value, rest = f"({total} + 2 * {terms})", "0", f"({n} + 2)"
    for _ in range(STEPS):
        value, rest = f"({value} * {STEP} + {rest} * {STEP} div {whole})", f"({rest} * {STEP} % {whole})"
    return F.expr(f"1 + {value}")


def shares(n: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The same for arrays, where ``whole`` is the total with what smoothing adds."""
    value, rest = np.zeros_like(n), n + 2
    for _ in range(STEPS):
        digits, rest = np.divmod(rest * STEP, whole)
        value = value * STEP + digits
    return 1 + value


def distance(p: str, q: str) -> F.Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


class PatternTree:
    """Prefix tree over terms' rows of (source, count) steps.

    Rows that begin with the same steps share the nodes of these steps, so whatever
    concerns a node and one above it is computed once for all of them.
    """

    def __init__(self, sources: list[np.ndarray], counts: list[np.ndarray], times: np.ndarray):
        depth = np.fromiter(map(len, sources), np.int64, len(sources))
        row, step = np.repeat(np.arange(len(depth)), depth), np.concatenate([np.arange(d) for d in depth.tolist()])
        grid = np.full((len(depth), int(depth.max()), 2), -1, np.int64)
        grid[row, step] = np.stack([np.concatenate(sources), np.concatenate(counts)], axis=1)
        order = np.lexsort(grid.reshape(len(depth), -1).T[::-1])
        self.steps, self.depth, self.times = grid[order], depth[order], times[order]
        self.new = np.ones(grid.shape[:2], bool)  # a node begins here
        self.new[1:] = np.logical_or.accumulate((self.steps[1:] != self.steps[:-1]).any(axis=2), axis=1)

    def nodes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """First rows of the nodes at a level, and how many terms run through each."""
        here = np.flatnonzero(self.depth > level)
        first = np.flatnonzero(self.new[here, level])
        return here[first], np.add.reduceat(self.times[here], first)

    def corrections(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What terms that two sources both use add to the distance summed source by source.

        ``whole`` is each source's total.  Returns the numbers of both sources and the sum.
        """

        def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
            return (p - q) * (p - q) // (p + q)

        unused = shares(np.zeros_like(whole), whole)
        total = [np.zeros(0, np.int64)] * 2
        for low in range(1, self.new.shape[1]):
            rows, times = self.nodes(low)
            b, n = self.steps[rows, low, None].transpose(2, 0, 1)
            a, above = self.steps[rows, :low].transpose(2, 0, 1)
            p, q, p0, q0 = shares(above, whole[a]), shares(n, whole[b]), unused[a], unused[b]
            value = times[:, None] * (f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0))
            new = summed((a * len(whole) + b).ravel(), value.ravel())
            total = summed(*[np.concatenate(x) for x in zip(total, new)])
        return *np.divmod(total[0], len(whole)), total[1]


def shared_terms(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Corrections of all pairs of sources that share terms: ``lang``, ``a``, ``b``, ``value``.

    Terms with equal counts are one row of a tree.  The rows of a language are spread over
    trees of bounded size.
    """

    def grow(rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["lang", "a", "b", "value"])
        sources = sources.sort_values("mark")
        marks, whole = sources["mark"].to_numpy(), (sources["total"] + 2 * sources["terms"]).to_numpy()
        at = [np.searchsorted(marks, x) for x in rows["marks"]]
        a, b, value = PatternTree(at, rows["counts"].tolist(), rows["times"].to_numpy()).corrections(whole)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "a": marks[a], "b": marks[b], "value": value})

    patterns = used.where(F.size("marks") > 1).groupBy("lang", "marks", "counts").agg(F.count("*").alias("times"))
    trees = groups.groupBy("lang").agg(F.ceil(F.max("terms") / TREE_ROWS).alias("trees"))
    patterns = patterns.join(trees, "lang").withColumn("tree", F.pmod(F.xxhash64("marks", "counts"), F.col("trees")))
    beside = groups.join(trees.where("trees > 0"), "lang").withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
    found = (
        patterns.select("lang", "tree", "marks", "counts", "times")
        .groupBy("lang", "tree")
        .cogroup(beside.select("lang", "tree", "mark", "total", "terms").groupBy("lang", "tree"))
        .applyInPandas(grow, "lang string, a long, b long, value long")
    )
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare each source's terms with those of the other sources and of its whole language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair``
    the item is each other source of the language and the value their distance, summed over
    the language's terms; in part ``term`` the items are the ``top_terms`` terms that the source
    uses most beyond the language.  Ranks start at 1, equal values in order of the item.

    A language's terms are those in at least ``least_documents`` of its documents.  Shares of
    terms are smoothed and all arithmetic is on whole numbers.  Null texts, languages and
    sources count as empty ones; repeated rows count each time; other columns are not read.
    No documents give no rows.

    Most terms are used by few sources.  The distance of two sources is therefore first taken
    as if no term were used by both, from how many terms of each have which count.  Prefix
    trees over the terms' rows of counts then correct it for terms that both use.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("mark", F.xxhash64("source"))
    used = stored(common_terms(rows.select("lang", "mark", "text"), least_documents), "common-terms")
    uses = (
        used.withColumn("lang_n", F.expr("aggregate(counts, 0L, (a, b) -> a + b)"))
        .select("lang", "term", "lang_n", F.explode(F.arrays_zip("marks", "counts")).alias("use"))
        .select("lang", "term", "lang_n", F.col("use.marks").alias("mark"), F.col("use.counts").alias("n"))
    )
    totals = uses.groupBy("lang", "mark").agg(F.sum("n").alias("total"))
    langs = used.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.expr("aggregate(counts, 0L, (a, b) -> a + b)")).alias("lang_total"))
    groups = stored(
        rows.select("lang", "source", "mark")
        .distinct()
        .join(totals, ["lang", "mark"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("unused", F.when(F.col("terms") > 0, share("0L", "total", "terms")).otherwise(1)),
        "sources",
    )
    both = shared_terms(used, groups)

    first = groups.select("lang", "source", "terms", F.col("mark").alias("a"), F.col("unused").alias("p0"))
    second = groups.select("lang", F.col("source").alias("item"), F.col("mark").alias("b"), F.col("unused").alias("q0"))
    pairs = first.join(second, "lang").where("a <> b")
    # Terms that only one of two sources uses, by their count in it.
    alone = (
        uses.groupBy("lang", "mark", "n")
        .agg(F.count("*").alias("times"))
        .join(groups, ["lang", "mark"])
        .select("lang", F.col("mark").alias("a"), F.col("unused").alias("p0"), share("n", "total", "terms").alias("p"), "times")
        .join(second, "lang")
        .where("a <> b")
        .groupBy("lang", "a", "b")
        .agg(F.sum(F.col("times") * (distance("p", "q0") - distance("p0", "q0"))).alias("value"))
    )
    more = alone.unionAll(both)
    more = more.unionAll(more.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    more = more.groupBy("lang", "a", "b").agg(F.sum("value").alias("more"))
    by_pair = pairs.join(more, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.col("terms") * distance("p0", "q0") + F.coalesce("more", F.lit(0))).alias("value"),
    )
    by_term = (
        uses.join(groups, ["lang", "mark"])
        .withColumn("p", share("n", "total", "terms"))
        .withColumn("q", share("lang_n", "lang_total", "terms"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    top = by_term.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return by_pair.withColumn("rank", rank).unionAll(top)


def document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of all documents differ, and the terms that mark each."""
    return source_divergence(read(spark, sf_dir, "documents"))


SOURCE_DIVERGENCE = r"""
with words as (
    select row_number() over () as document, coalesce(lang, '') as lang, coalesce(source, '') as source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents
), groups as (
    select distinct lang, source from words
), uses as (
    select document, lang, source, unnest(terms) as term from words
), kept as (
    select lang, term, count(*) as lang_n from uses group by all having count(distinct document) >= 10
), counts as (
    select lang, source, term, lang_n, coalesce(n, 0) as n
    from groups join kept using (lang)
    left join (select lang, source, term, count(*) as n from uses group by all) using (lang, source, term)
), shares as (
    select *,
        1 + (1000000000::hugeint * (n + 2)) // (sum(n) over (partition by lang, source) + 2 * count(*) over (partition by lang, source)) as p,
        1 + (1000000000::hugeint * (lang_n + 2)) // (sum(lang_n) over (partition by lang, source) + 2 * count(*) over (partition by lang, source)) as q
    from counts
), found as (
    select a.lang, a.source, 'pair' as part, b.source as item,
        coalesce((select sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) from shares x join shares y using (lang, term)
            where x.lang = a.lang and x.source = a.source and y.source = b.source), 0)::bigint as value
    from groups a join groups b on a.lang = b.lang and a.source <> b.source
    union all
    select lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::bigint from shares where n > 0 and p > q
)
select lang, source, part, item, value, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from found
qualify part = 'pair' or rank <= 10
"""
