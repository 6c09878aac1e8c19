"""Turn raw documents into packed training sequences.

Each stage works on all that the one before it kept: poor texts go, one document of each
group of near duplicates stays, passages that an earlier document holds are cut out,
documents with benchmark items go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.llm import leaks, packing, quality, repeats, simhash
from lapselab.llm.tables import read, stored


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``.

    The ids are stored first: Spark then knows their size before it plans the join, and
    shuffles the texts only if the ids are too many to broadcast.
    """
    return docs.join(stored(ids, "dropped"), "doc_id", "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(quality.labelled_texts(docs, read(spark, sf_dir, "labels")))
    return quality.score(docs, model).where(F.col("score") >= quality.THRESHOLD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; those without an id stay."""
    groups = simhash.near_duplicates(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return without(docs, others)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds.

    A character of which only a part is left goes as well.  A document may end up empty, and
    a null text comes back as an empty one.
    """
    found = repeats.unrepeated(docs, whole_rows=True, whole_characters=True)
    left = found.select("row.*", F.col("kept").cast("string").alias("text"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = leaks.leaked_items(docs, read(spark, sf_dir, "benchmark"))
    return without(docs, found.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' token pieces in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is stored and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
