"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm.tables import numbered, read, slice_of, stored

# Words whose ids a Python worker remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 500_000
# New words that run through the tokenizer as one text, and characters of text whose words are looked up together.
RUN_WORDS, BLOCK_CHARS = 300, 1 << 22


class WordEncoder:
    """Token ids of texts, as bytes, looked up word by word.

    For tokenizers that drop white space, so that a text's ids are those of its words in
    a row.  Each distinct word runs through the tokenizer once, together with others.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        runs = [words[i : i + RUN_WORDS] for i in range(0, len(words), RUN_WORDS)]
        found = self.tokenizer.encode_batch([b" ".join(run).decode() for run in runs], add_special_tokens=False)
        for run, tokens in zip(runs, found):
            ids = np.array(tokens.ids, "<u4").tobytes()
            starts = np.cumsum([0, *(len(w.decode()) + 1 for w in run)])  # in characters, as the tokenizer counts
            ends = 4 * np.searchsorted([start for start, _ in tokens.offsets], starts)
            self.ids.update((w, ids[a:b]) for w, a, b in zip(run, ends.tolist(), ends[1:].tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        found = [text.encode().split() for text in texts]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        if new := set().union(*found).difference(self.ids):
            self.learn(list(new))
        return [b"".join(map(self.ids.__getitem__, words)) for words in found]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def cut_documents(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token pieces of every document: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids``.

    Every document ends in ``end_id``, so an empty or null text is one token.  Documents of
    more than ``capacity`` tokens are cut into full pieces and a shorter last one.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer), np.array(end_id, "<u4").tobytes()
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, block in texts.groupby(texts.str.len().cumsum() // BLOCK_CHARS):
                rows = []
                for doc, ids in zip(batch["key"][block.index], encoder.encode(block.tolist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        part = ids[4 * start : 4 * (start + capacity)]
                        rows.append((doc, piece, start, len(part) // 4, zlib.crc32(part), part))
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32", "ids"])

    kind = documents.schema[key].dataType.simpleString()
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    return source.mapInPandas(cut, schema).withColumnRenamed("key", key)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[Counter[int], int]]:
    """Best-two-fit over the counts of each length: (lengths in a bin, number of such bins).

    A bin takes the largest piece left, again and again.  Then its smallest piece makes
    way for two others that fill the gap more tightly, if there are such.  As the choice
    depends only on which lengths are left, equal bins are planned at once.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        here: Counter[int] = Counter()
        gap = capacity
        while gap and (fits := np.flatnonzero(left[1 : gap + 1])).size:
            length = int(fits[-1]) + 1
            here[length] += 1
            left[length] -= 1
            gap -= length
        smallest = min(here)
        if gap and here.total() > 1:
            room = gap + smallest
            firsts = np.flatnonzero(left[: room // 2 + 1])
            best = (smallest, 0, 0)
            for a in firsts[::-1].tolist():
                seconds = np.flatnonzero(left[a : room - a + 1])
                if seconds.size:
                    b = a + int(seconds[-1])
                    if (b > a or left[a] > 1) and a + b > best[0]:
                        best = (a + b, a, b)
                        if a + b == room:
                            break
            if best[1]:
                left[smallest] += 1
                here[smallest] -= 1
                here.update(best[1:])
                left[best[1]] -= 1
                left[best[2]] -= 1
                here = +here
        more = min(int(left[length]) // n for length, n in here.items())
        for length, n in here.items():
            left[length] -= n * more
        plan.append((here, more + 1))
    return plan


def pack(pieces: DataFrame, capacity: int, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of 1 to ``capacity`` tokens.

    Only the number of pieces of each length reaches the driver, so the plan is bounded by
    the capacity.  Pieces of one length are numbered in slices and take the places that the
    plan has for that length.  No piece gives no sequence.
    """
    counts = dict(pieces.groupBy(length).count().collect())
    spark = pieces.sparkSession
    places, done, first = [], Counter(), 0
    for lengths, bins in plan_bins(counts, capacity):
        offset = 0
        for size, n in sorted(lengths.items(), reverse=True):
            places.append((size, done[size], done[size] + n * bins, n, first, offset))
            done[size] += n * bins
            offset += size * n
        first += bins
    by_length = (
        spark.createDataFrame(places, "_size long, low long, high long, n long, first long, at long")
        .groupBy("_size")
        .agg(F.collect_list(F.struct("low", "high", "n", "first", "at")).alias("_places"))
    )
    ranked = numbered(pieces.withColumn("_slice", slice_of(*order)), [length], "_slice", list(order), "_rank")
    place = F.filter("_places", lambda p: (F.col("_rank") >= p["low"]) & (F.col("_rank") < p["high"]))[0]
    within = F.col("_rank") - F.col("_place.low")
    return (
        ranked.join(F.broadcast(by_length), F.col(length) == F.col("_size"))
        .withColumn("_place", place)
        .withColumn("sequence_id", F.col("_place.first") + F.floor(within / F.col("_place.n")))
        .withColumn("offset", F.col("_place.at") + within % F.col("_place.n") * F.col(length))
        .drop("_size", "_places", "_rank", "_slice", "_place")
    )


CAPACITY, END_ID = 4096, 1


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    return pack_texts(read(spark, sf_dir, "documents"))


def pack_texts(documents: DataFrame) -> DataFrame:
    pieces = cut_documents(documents, tokenizer_file(), CAPACITY, END_ID).drop("ids")
    return pack(stored(pieces, "token-pieces"), CAPACITY)
