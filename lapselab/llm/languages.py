"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.tables import read, sampled

# Symbols are letters folded into 255 classes, and 0 for all else.  Trigrams of symbols thus
# have 24 bits, which bounds a model at 2**24 entries for each language.
BITS = 8
UNKNOWN = "und"
# Texts are joined up to so many characters at once.
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def symbols() -> np.ndarray:
    """The symbol of every code point; upper and lower case are one."""
    points = [ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)]
    lower = np.array(points, np.uint32)
    return np.where(lower > 0, np.where(lower < 256, lower, 1 + lower * np.uint32(2654435761) % 255), 0).astype(np.uint8)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams that end in a letter or right after one, and the text that each stems from.

    Texts are framed by blanks, so a word's first letters count as such.
    """
    joined = "".join(f"  {t} " for t in texts)
    of = symbols()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint32)
    keys = (of[:-2] << np.uint32(2 * BITS)) | (of[1:-1] << np.uint32(BITS)) | of[2:]
    owner = np.repeat(np.arange(len(texts)), np.fromiter((len(t) + 3 for t in texts), np.int64, len(texts)))[2:]
    counted = (of[2:] > 0) | (of[1:-1] > 0)
    return keys[counted], owner[counted]


def blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about BLOCK characters, with the number of the first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > BLOCK:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


class KneserNey:
    """Trigram probabilities of one language, in sorted arrays of n-gram keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = []
        for _ in range(3):
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(float)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at = np.unique(keys >> BITS, return_inverse=True)
            totals, kinds = np.bincount(at, counts), np.bincount(at)
            self.levels.append((keys, (counts - discount) / totals[at], contexts, discount * kinds / totals))
            # The shorter n-grams count the different symbols met before them.
            width = BITS * (3 - len(self.levels))
            keys, counts = np.unique(keys & ((1 << width) - 1), return_counts=True) if width else (keys, counts)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        p = np.full(len(keys), 2.0**-BITS)
        for level, (known, share, contexts, weight) in reversed(list(enumerate(self.levels))):
            part = keys & ((1 << BITS * (3 - level)) - 1)
            before = part >> BITS
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            p = p * np.where(contexts[at] == before, weight[at], 1.0)
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            p = p + np.where(known[at] == part, share[at], 0.0)
        return p


class LanguageModel:
    """All languages' models side by side, with the calibration of their scores."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.models = [
            KneserNey(g["key"].to_numpy(np.int64), g["n"].to_numpy()) for _, g in counts.groupby("lang")
        ]
        self.keys = np.unique(counts["key"].to_numpy(np.int64)).astype(np.uint32)
        self.bits = self.costs(self.keys)
        self.sharpness, self.limits = 1.0, np.full(len(self.languages), np.inf)

    def costs(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m(keys.astype(np.int64))) for m in self.models], axis=1).astype(np.float32)

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per symbol of each text in each language; infinite for texts without letters."""
        out = np.full((len(texts), len(self.languages)), np.inf)
        for first, part in blocks(texts):
            keys, owner = trigrams(part)
            if not len(keys):
                continue
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            bits = self.bits[at]
            new = np.flatnonzero(self.keys[at] != keys)
            if new.size:
                fresh, back = np.unique(keys[new], return_inverse=True)
                bits[new] = self.costs(fresh)[back]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            out[first + owner[starts]] = np.add.reduceat(bits, starts, axis=0, dtype=np.float64) / sizes[:, None]
        return out

    def calibrate(self, texts: list[str], langs: list[str]) -> None:
        """Fit how sharply entropies turn into a score, and the largest usual entropy of each language."""
        entropies = self.entropies(texts)
        truth = np.array([self.languages.index(x) for x in langs], int)
        lettered = np.isfinite(entropies).all(axis=1)
        entropies, truth = entropies[lettered], truth[lettered]
        if not len(truth):
            return
        rows = np.arange(len(truth))
        choices = 2.0 ** np.arange(-2, 9)
        loss = [-np.log(np.maximum(self.shares(entropies, s)[rows, truth], 1e-9)).mean() for s in choices]
        self.sharpness = float(choices[int(np.argmin(loss))])
        for i in range(len(self.languages)):
            if (truth == i).any():
                self.limits[i] = np.quantile(entropies[truth == i, i], 0.999)

    @staticmethod
    def shares(entropies: np.ndarray, sharpness: float) -> np.ndarray:
        e = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
        return e / e.sum(axis=1, keepdims=True)


def fit(labelled: DataFrame, lang: str = "lang", text: str = "text", calibration_rows: int = 5000) -> LanguageModel | None:
    """Count trigrams over all labelled rows and fit one model for each language.

    Scores are calibrated on about ``calibration_rows`` of them, drawn at random.
    Rows without text or language are left out.  None if no row has a letter.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts = [np.unique(trigrams(part)[0], return_counts=True) for _, part in blocks(texts.tolist())]
                found = pd.DataFrame({"key": np.concatenate([k for k, _ in parts]), "n": np.concatenate([n for _, n in parts])})
                found = found.groupby("key", as_index=False)["n"].sum().astype("int64")
                yield found.assign(lang=lang)[["lang", "key", "n"]]

    counts = rows.mapInPandas(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # bounded by the number of trigrams of symbols
    if counts.empty:
        return None
    model = LanguageModel(counts)
    sample = sampled(rows, calibration_rows).where(F.col("lang").isin(model.languages)).toPandas()
    model.calibrate(sample["text"].tolist(), sample["lang"].tolist())
    return model


def identify(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row.

    The language with the lowest cross-entropy per symbol wins, the first by name on a tie.
    ``score`` is its calibrated share.  ``accepted`` is false where even that language finds
    the text stranger than 999 in 1000 of its own.  Null texts and texts without a letter
    are ``und`` with score 0.  Columns of these names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "accepted")]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.select(kept).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            n = len(batch)
            pred, score, accepted = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n, bool)
            if model is not None:
                entropies = model.entropies([t or "" for t in batch["__text"]])
                at = np.flatnonzero(np.isfinite(entropies).all(axis=1))
                best = entropies[at].argmin(axis=1)
                pred[at] = np.array(model.languages, object)[best]
                score[at] = model.shares(entropies[at], model.sharpness)[np.arange(len(at)), best]
                accepted[at] = entropies[at, best] <= model.limits[best]
            yield batch.drop(columns="__text").assign(lang_pred=pred, score=score, accepted=accepted)

    return documents.select(*kept, F.col(text).alias("__text")).mapInPandas(predict, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those that name theirs."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read(spark, sf_dir, "documents").withColumn("held_out", held_out)
    model = fit(documents.where(~F.col("held_out")))
    found = identify(documents.select("doc_id", "held_out", F.col("text")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")
