"""Text quality by a linear classifier on n-grams scaled with class log-count ratios."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.tables import read, sampled, stored

# N-grams are hashed into so many bits, which bounds the model.
BITS = 18
# An n-gram of word shapes also counts as a feature of its own from these shares of a text on.
LEVELS = (0.0, 1 / 32, 1 / 8, 1 / 3)
THRESHOLD = 0.3
# Labels of 12 bytes each that may be broadcast.
BROADCAST_LABELS = 2_000_000


class WordShapes:
    """The feature of each distinct word and the number of its shape, remembered per process.

    A shape keeps capitals, digits and signs, but one letter for each run of letters:
    ``Word,`` is ``Aa,`` and ``WORD!!`` is ``A!!``.
    """

    KINDS = bytes(
        65 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 48 if chr(c).isdigit() and c < 128 else 97 if chr(c).isalpha() or c > 127 else c
        for c in range(256)
    )
    RUNS = re.compile(rb"(.)\1+", re.DOTALL)
    REMEMBERED = 200_000

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            shape = self.RUNS.sub(rb"\1", word.translate(self.KINDS))
            known[word] = zlib.crc32(word.lower()) << 31 | zlib.crc32(shape) >> 1
        both = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        return both >> 31, both & 0x7FFFFFFF


@lru_cache(maxsize=1)
def word_shapes() -> WordShapes:
    return WordShapes()


def _slot(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """Sorted distinct slots of the n-grams that ``text`` has.

    These are its words, and runs of one to three word shapes, where a word that repeats the
    one before has a shape of its own.  A text without words has the single slot 0.
    """
    words = (text or "").encode().split()
    if not words:
        return np.zeros(1, np.int64)
    word, shape = word_shapes()(words)
    shape = shape + (np.diff(word, prepend=-1) == 0)
    found = [_slot(word, 1)]
    gram = np.zeros(len(shape), np.int64)
    for n in range(3):
        if n >= len(shape):
            break
        gram = gram[: len(shape) - n] * 1_000_003 + shape[n:]
        kinds, counts = np.unique(gram, return_counts=True)
        found += [_slot(kinds[counts > share * len(gram)], 10 * n + level + 2) for level, share in enumerate(LEVELS)]
    return np.unique(np.concatenate(found))


class NaiveBayesSvm:
    """A linear support vector machine over indicators times log-count ratios."""

    def __init__(self, ratios: np.ndarray):
        self.ratios = ratios
        self.weights, self.bias = np.zeros(len(ratios)), 0.0
        self.slope, self.shift = 1.0, 0.0

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() / np.sqrt(len(r)) for r in rows]) + self.bias

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.shift, -30, 30)))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> None:
        """Dual coordinate descent on the hinge loss; the bias is a constant feature."""
        signs = np.where(labels > 0, 1.0, -1.0)
        values = [self.ratios[r] / np.sqrt(len(r)) for r in rows]
        norms = np.array([v @ v + 1 for v in values])
        alpha, scaled = np.zeros(len(rows)), np.zeros(len(self.ratios))
        shuffle = np.random.default_rng(0)
        self.bias = 0.0
        for _ in range(passes):
            for i in shuffle.permutation(len(rows)):
                gradient = signs[i] * (scaled[rows[i]] @ values[i] + self.bias) - 1
                new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
                if new != alpha[i]:
                    step = (new - alpha[i]) * signs[i]
                    scaled[rows[i]] += step * values[i]
                    self.bias += step
                    alpha[i] = new
        self.weights = scaled * self.ratios

    def calibrate(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        """Fit a logistic curve from margins to the share of label 1."""
        x = np.stack([self.margins(rows), np.ones(len(rows))], axis=1)
        # Smoothed targets keep the curve finite when the classes can be told apart.
        ones = labels.sum()
        target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
        at = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
            at = at - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-6 * at), -5, 5)
        self.slope, self.shift = at


def train(
    labelled: DataFrame, label: str = "quality", text: str = "text", sample_rows: int = 10_000
) -> NaiveBayesSvm | None:
    """Fit a model on rows with a 0/1 ``label``.

    Log-count ratios cover all rows.  The vectors are fitted on about ``sample_rows`` of
    them, drawn at random, a fifth of which calibrates the scores.  Rows
    without label or text are left out.  None without rows of both labels.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna()

    def represent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"slots": [features(t).astype("<i4").tobytes() for t in batch["text"]], "label": batch["label"]})

    known = stored(rows.mapInPandas(represent, "slots binary, label int"), "labelled-features")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for kind, found in batch.groupby(batch["label"] > 0)["slots"]:
                n[int(kind)] += np.bincount(np.frombuffer(b"".join(found), "<i4"), minlength=1 << BITS)
        slots = np.flatnonzero(n.any(axis=0))
        yield pd.DataFrame({"slot": slots, "zeros": n[0, slots], "ones": n[1, slots]})

    counts = known.mapInPandas(count, "slot long, zeros long, ones long").groupBy("slot")
    counts = counts.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toPandas()  # 2**BITS rows at most
    n = np.ones((2, 1 << BITS))
    n[:, counts["slot"].to_numpy(np.int64)] += counts[["zeros", "ones"]].to_numpy(float).T
    shares = n / n.sum(axis=1, keepdims=True)

    sample = sampled(known, sample_rows).toPandas()
    labels = (sample["label"].to_numpy() > 0).astype(int)
    if len(set(labels)) < 2:
        return None
    slots = [np.frombuffer(s, "<i4").astype(np.int64) for s in sample["slots"]]
    kept_back = np.arange(len(slots)) % 5 == 0
    model = NaiveBayesSvm(np.log(shares[1] / shares[0]))
    model.fit([s for s, k in zip(slots, kept_back) if not k], labels[~kept_back])
    model.calibrate([s for s, k in zip(slots, kept_back) if k], labels[kept_back])
    return model


def score(documents: DataFrame, model: NaiveBayesSvm | None, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row: how likely its text has label 1.

    Null texts score as empty ones.  Without a model every score is 0.5.  A column named
    ``score`` is replaced.
    """
    kept = [c for c in documents.columns if c != "score"]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            values = np.full(len(batch), 0.5) if model is None else model.scores([features(t) for t in batch["__text"]])
            yield batch.drop(columns="__text").assign(score=values)

    schema = documents.select(kept).schema.add("score", "double")
    return documents.select(*kept, F.col(text).alias("__text")).mapInPandas(add, schema)


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have a quality label, with it.

    Up to BROADCAST_LABELS labels are sent to every executor, which spares a shuffle of the
    texts.  More of them are joined by a shuffle.
    """
    labels = labels.select("doc_id", "quality")
    few = labels.count() <= BROADCAST_LABELS
    return documents.join(F.broadcast(labels) if few else labels, "doc_id")


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a quality label, but for one document in five, kept for measuring."""
    return with_labels(documents.where(~held_out()), labels)


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    documents = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = train(labelled_texts(documents, read(spark, sf_dir, "labels")))
    scored = score(documents.withColumn("held_out", held_out()), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
