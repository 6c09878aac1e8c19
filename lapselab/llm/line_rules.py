"""Keep documents that are mostly content, with lines labelled by a conditional random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.quality import with_labels
from lapselab.llm.tables import read, sampled

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3
MIN_CONTENT = 0.5
FEATURES = 9


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 8-word windows."""
    raw = (text or "").encode()
    words = raw.split()
    chars = len(text or "") - (len(raw) - len(raw.translate(None, SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    repeated = 0
    if len(words) > WINDOW:
        of_word = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + of_word[k : k + len(windows)]
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        twice = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
        edges = np.zeros(len(words) + 1, np.int64)
        edges[twice] += 1
        edges[: len(words) + 1] -= np.bincount(twice + WINDOW, minlength=len(words) + 1)[: len(words) + 1]
        repeated = int((np.cumsum(edges) > 0).sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Yes-or-no features of each line that has a word, and the number of its words."""
    rows, sizes, seen = [], [], set()
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        n = len(line)
        signs = n - len(line.translate(None, SYMBOLS + b"!"))
        capitals, small = n - len(line.translate(None, CAPITALS)), n - len(line.translate(None, SMALL))
        digits = n - len(line.translate(None, DIGITS))
        same = sum(a == b for a, b in zip(words, words[1:]))
        rows.append(
            (
                1,
                50 * signs > n,
                12 * signs > n,
                capitals > small,
                5 * digits > n,
                4 * same > len(words),
                line in seen,
                len(words) < 4,
                line.rstrip()[-1:] not in b".?:;",
            )
        )
        sizes.append(len(words))
        seen.add(line)
    return np.array(rows, np.int8).reshape(-1, FEATURES), np.array(sizes, np.int64)


class LineField:
    """A linear-chain conditional random field with the labels content (0) and boilerplate (1)."""

    def __init__(self) -> None:
        self.weights = np.zeros(FEATURES)  # for boilerplate against content
        self.moves = np.zeros((2, 2))  # from the label of a line to that of the next

    def fit(self, texts: list[np.ndarray], labels: list[np.ndarray], chained: bool, steps: int = 120, length: int = 32) -> None:
        """Maximise the likelihood of the labels, over stretches of at most ``length`` lines."""
        cut = [(x[i : i + length], y[i : i + length]) for x, y in zip(texts, labels) for i in range(0, len(x), length)]
        real = np.arange(length) < np.array([len(x) for x, _ in cut])[:, None]
        given = np.zeros((*real.shape, FEATURES))
        truth = np.zeros(real.shape, int)
        given[real], truth[real] = np.concatenate([x for x, _ in cut]), np.concatenate([y for _, y in cut])
        pairs = real[:, 1:]
        met = np.zeros((2, 2))
        np.add.at(met, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
        total, mean, square = real.sum(), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
        for step in range(1, steps + 1):
            own = np.zeros((*real.shape, 2))
            own[..., 1] = given @ self.weights
            ahead, behind = own.copy(), np.zeros_like(own)
            for t in range(1, length):
                ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1)
            for t in range(length - 2, -1, -1):
                after = self.moves + (own[:, t + 1] + behind[:, t + 1])[:, None, :]
                behind[:, t] = np.where(pairs[:, t, None], np.logaddexp.reduce(after, axis=2), 0)
            both = ahead + behind
            norm = np.logaddexp.reduce(both, axis=2)
            chance = np.exp(both[..., 1] - norm)
            joint = ahead[:, :-1, :, None] + self.moves + (own[:, 1:] + behind[:, 1:])[:, :, None, :]
            expected = np.exp(joint - norm[:, :-1, None, None])[pairs].sum(axis=0)
            slope = np.concatenate([np.einsum("dt,dtf->f", (truth - chance) * real, given), (met - expected).ravel() * chained])
            slope = slope / total - 1e-4 * np.concatenate([self.weights, self.moves.ravel()])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            move = 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights = self.weights + move[:FEATURES]
            self.moves = self.moves + move[FEATURES:].reshape(2, 2)

    def label(self, lines: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Viterbi labels of the lines of many texts; ``sizes`` has the lines of each text."""
        own = lines @ self.weights
        order = np.argsort(-sizes, kind="stable")
        starts, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
        back = np.zeros((len(lines), 2), np.int8)
        best = np.zeros((len(sizes), 2))
        for t in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -t))  # texts with more than t lines
            at = starts[:n] + t
            if t:
                ways = best[:n, :, None] + self.moves
                back[at] = ways.argmax(axis=1)
                best[:n] = ways.max(axis=1)
            best[:n, 1] += own[at]
        labels = np.zeros(len(lines), np.int8)
        now = best.argmax(axis=1).astype(np.int8)
        for t in range((int(left[0]) if len(left) else 0) - 1, -1, -1):
            n = int(np.searchsorted(-left, -t))
            at = starts[:n] + t
            labels[at] = now[:n]
            now[:n] = back[at, now[:n]]
        return labels


def train(labelled: DataFrame, label: str = "quality", text: str = "text", sample_rows: int = 1000) -> LineField:
    """Fit a field from documents with a 0/1 quality ``label``, about ``sample_rows`` of them.

    Lines of good documents are content.  In poor ones, a first fit without the chain tells
    which lines are boilerplate, and the chain is fitted on those labels.  Without rows all
    lines count as content.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna()
    sample = sampled(rows, sample_rows)

    def represent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [line_features(t)[0].tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lines": lines, "label": batch["label"]})

    found = sample.mapInPandas(represent, "lines binary, label int").toPandas()
    found = found[found["lines"].str.len() > 0]
    field = LineField()
    if found.empty:
        return field
    lines = [np.frombuffer(x, np.int8).reshape(-1, FEATURES) for x in found["lines"]]
    poor = found["label"].to_numpy() == 0
    field.fit(lines, [np.full(len(x), int(p)) for x, p in zip(lines, poor)], chained=False)
    field.fit(lines, [(x @ field.weights > 0).astype(int) * int(p) for x, p in zip(lines, poor)], chained=True)
    return field


def judge(documents: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts, ``content_share`` and the verdict to every row.

    ``base_failed`` marks texts of under 20 words and texts with over 30 % of their words in
    repeated 8-word windows.  ``content_share`` is the share of words in lines labelled as
    content, 0 for a text without words or a null one; ``kept`` needs half of them and a
    passed base.  Existing columns of these names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    last = ["base_failed", "content_share", "kept"]
    kept = [c for c in documents.columns if c not in added + last]
    schema = documents.select(kept).schema
    for name in added:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("content_share", "double").add("kept", "boolean")

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["__text"]
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, 5)
            found = [line_features(t) for t in texts]
            sizes = np.array([len(n) for _, n in found], np.int64)
            labels = field.label(np.concatenate([x for x, _ in found] or [np.zeros((0, FEATURES))]), sizes)
            owner = np.repeat(np.arange(len(batch)), sizes)
            words = np.concatenate([n for _, n in found] or [np.zeros(0)])
            share = np.bincount(owner, words * (labels == 0), len(batch)) / np.maximum(counts[:, 0], 1)
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > round(100 * MAX_REPEATED) * counts[:, 0])
            out = batch.drop(columns="__text").assign(**dict(zip(added, counts.T)))
            yield out.assign(base_failed=failed, content_share=share, kept=~failed & (share >= MIN_CONTENT))

    return documents.select(*kept, F.col(text).alias("__text")).mapInPandas(add, schema)


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and whether its lines are mostly content."""
    documents = read(spark, sf_dir, "documents").select("doc_id", "text")
    field = train(with_labels(documents, read(spark, sf_dir, "labels")))
    return judge(documents.select("doc_id", "text"), field).drop("text")
